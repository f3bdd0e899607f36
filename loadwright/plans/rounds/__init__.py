"""Load game rounds from per-tenant sources into a single table partitioned by day."""
