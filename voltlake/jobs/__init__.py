"""Batch jobs that read and publish warehouse tables. All jobs are safe to rerun."""
