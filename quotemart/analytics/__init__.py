"""Market analytics on the warehouse: indicators, indexes, co-movement, cohorts, entity resolution and FX rates."""
