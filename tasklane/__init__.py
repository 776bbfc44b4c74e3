"""tasklane: task backlogs and time tracking for many owners, as Spark jobs.

The library turns a personal to-do service into DataFrame-to-DataFrame jobs:
create commands are validated and turned into task rows, each owner's open
work is ranked by priority and deadline, start/pause/complete clicks are
replayed into statuses and logged hours, recurring templates re-create tasks,
and daily digests are rendered. Every job keys its work by ``owner_id`` so the
same code runs for one owner on a laptop or for millions on a cluster.

Modules:

* ``tasklane.schema`` - declared schemas of the six tables.
* ``tasklane.sources`` - readers and writers for those tables.
* ``tasklane.functions`` - column expressions (time, ordering, text, rendering).
* ``tasklane.operators`` - the batch jobs, one function per operation.
* ``tasklane.plans`` - end-to-end jobs that read, compute and write tables.
* ``tasklane.streaming`` - Structured Streaming forms of intake, clicks and digests.
"""

__version__ = "0.1.0"
