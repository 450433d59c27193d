"""Batch jobs that read tables, apply operators, write the results and report on the run."""
