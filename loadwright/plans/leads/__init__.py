"""Sales leads: status counts by period and person attributes, and status transitions."""
