"""Publication schedule of the daily source files."""

from dataclasses import dataclass
from datetime import date, timedelta

# First and last publication dates.
FIRST_DAY = date(2020, 1, 22)
LAST_DAY = date(2023, 3, 9)


@dataclass(frozen=True)
class Schedule:
    """Inclusive date range from ``first`` to ``last``; empty if ``last`` is before ``first``."""

    first: date = FIRST_DAY
    last: date = LAST_DAY

    def file_names(self) -> list[str]:
        days = (
            self.first + timedelta(days=offset)
            for offset in range((self.last - self.first).days + 1)
        )
        return [f"{day:%m-%d-%Y}.csv" for day in days]


FULL_SCHEDULE = Schedule()
