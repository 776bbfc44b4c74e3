"""Structured Streaming forms of intake, clicks, picks and daily completions.

Sources are file streams read with declared schemas. Sinks are either
Spark's exactly-once file sink or ``foreachBatch`` writers that replace one
``batch_id=N`` folder per micro-batch, so a batch re-run after a failure
overwrites its own output instead of adding to it. Every query keeps its
progress in a checkpoint folder and resumes from it after a stop.
"""
