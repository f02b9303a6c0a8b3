SELECT object_name, record_number, reason, text AS raw_text FROM ${checked_records} WHERE reason IS NOT NULL
