"""Player activity: export of daily tables to monthly outputs, and related reports."""
