"""Read-only data quality checks for each layer: landed responses and files, staging, the star schema and its prices."""
