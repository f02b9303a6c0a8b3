SELECT * EXCLUDE (fetched_at, item) FROM ${listing_items}
