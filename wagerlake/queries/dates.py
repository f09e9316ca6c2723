"""Date ranges for the built-in reports."""

from dataclasses import dataclass
from datetime import date, datetime

from wagerlake.functions.periods import Period, month_start


@dataclass(frozen=True)
class ReportDates:
    """A reporting period (``first_day`` to ``run_date``) and the source tables' export time."""

    first_day: date
    run_date: date
    exported_at: datetime

    @property
    def through_run_date(self) -> Period:
        return Period.days(self.first_day, self.run_date)

    @property
    def before_run_date(self) -> Period:
        return Period.between(self.first_day, self.run_date)

    @property
    def whole_weeks(self) -> int:
        return ((self.run_date - self.first_day).days + 1) // 7

    def quarter(self, offset: int = 0) -> Period:
        """Return the run date's calendar quarter, shifted by ``offset`` quarters."""
        quarter_start = month_start(
            self.run_date, 3 * offset - (self.run_date.month - 1) % 3
        )
        return Period.between(quarter_start, month_start(quarter_start, 3))


H1_2024 = ReportDates(
    date(2024, 1, 1), date(2024, 6, 30), exported_at=datetime(2024, 7, 3)
)
