"""Batch jobs that read input paths and publish tables. Each is safe to rerun if interrupted."""
