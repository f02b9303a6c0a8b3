SELECT * FROM ${loadable_records}
