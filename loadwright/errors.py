"""Custom exceptions raised by the jobs."""


class ConstraintError(Exception):
    """Raised when existing or incoming rows violate a table constraint."""


class ConcurrentWriteError(Exception):
    """Raised when another run committed to the table first. This run changed nothing and is safe to retry."""


class TooManyRowsError(Exception):
    """Raised when a list that must be small, such as tenants or column names, exceeds its size limit."""
