"""Read-only data quality checks that report problems in the feeds, the store and the warehouse."""
