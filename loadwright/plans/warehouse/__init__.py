"""Warehouse-wide jobs: the daily refresh and the constraint report."""
