"""Idempotent load jobs that build, extend or repair warehouse tables."""
