"""Read-only data quality checks for data loss, key collisions and inconsistent loads."""
