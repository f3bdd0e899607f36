"""Warehouse load jobs for PySpark: incremental reloads, JSON merges, exports, metrics and history tables."""

__version__ = "0.1.0"
