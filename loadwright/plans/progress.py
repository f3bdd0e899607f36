"""Per-day or per-month progress tracking for batched loads."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from loadwright.sources.tables import Table

COVERED_UP_TO = "covered_up_to"


@dataclass(frozen=True)
class Progress:
    """Track which of a table's periods a run still needs to load.

    Periods are identified by their start date, and `after` returns the start of the next period.
    `reach` is the run's end date, capped at today. A period is complete only once it is loaded by a run whose
    `reach` is past its last day. Until then, every run with a later `reach` than the previous one reloads it.
    """

    table: Table
    after: Callable[[date], date]
    reach: date

    def pending(self, periods: Iterable[date]) -> list[date]:
        return [
            period
            for period in periods
            if self.covered.get(str(period), "") < self._coverage(period)
        ]

    def marks(self, loaded_periods: Iterable[date]) -> dict[str, dict[str, str]]:
        """Return the checkpoint metadata to commit together with the rows of `loaded_periods`."""
        return {
            COVERED_UP_TO: self.covered
            | {
                str(period): self._coverage(period)
                for period in self.pending(loaded_periods)
            }
        }

    @property
    def covered(self) -> dict[str, str]:
        return self.table.marks.get(COVERED_UP_TO, {})

    def _coverage(self, period: date) -> str:
        return str(min(self.after(period), self.reach))
