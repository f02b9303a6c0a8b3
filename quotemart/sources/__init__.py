"""Readers and writers for data outside the warehouse: landed JSON responses, CSV snapshots and the raw lake."""
