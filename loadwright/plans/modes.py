"""Load modes, which determine the date range to process."""

from datetime import UTC, date, datetime
from enum import StrEnum


class Mode(StrEnum):
    AUTO = "auto"  # Load incrementally from the last loaded data through today
    RANGE = "range"  # Reload an explicit date range

    @classmethod
    def _missing_(cls, value: object) -> "Mode | None":
        """Accept the single-letter codes used by schedules: 'a' is AUTO and any other is RANGE."""
        if isinstance(value, str) and len(value) == 1:
            return cls.AUTO if value == "a" else cls.RANGE
        return None


def check_range(start: date | None, end: date | None) -> None:
    if start is None or end is None:
        raise ValueError("a range needs a start date and an end date")
    if end < start:
        raise ValueError(f"the range ends on {end}, before its start on {start}")


def utc_today() -> date:
    return datetime.now(UTC).date()
