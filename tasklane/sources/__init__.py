"""Readers and writers of the task tables."""
