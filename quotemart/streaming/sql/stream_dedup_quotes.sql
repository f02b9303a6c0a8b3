SELECT DISTINCT * EXCLUDE (row_id, loaded_at) FROM raw_stage
