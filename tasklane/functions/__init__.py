"""Column expressions shared by the jobs: time, ordering, text rules and rendering."""
