"""End-to-end jobs: read the stored tables, run operators, write results."""
