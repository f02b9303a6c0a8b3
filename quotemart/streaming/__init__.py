"""Structured Streaming jobs that keep warehouse tables up to date.

Each ``start_*`` function accepts any streaming DataFrame with the expected schema. Checkpoints are stored under
the warehouse location and batch processing is idempotent, so a job can be stopped and restarted at any point.
"""
