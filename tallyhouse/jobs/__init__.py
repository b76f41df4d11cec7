"""Batch jobs that write to tables. The caller supplies each job's input and target."""
