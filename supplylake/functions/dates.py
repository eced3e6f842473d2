"""Date expressions and the business calendar."""

from dataclasses import dataclass
from datetime import date, timedelta


def truncate_to_month(date_expr: str) -> str:
    """Truncate a date or timestamp to the first day of its month."""
    return f"trunc(CAST({date_expr} AS DATE), 'month')"


def day_of_week(date_expr: str) -> str:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return f"(dayofweek({date_expr}) - 1)"


def seconds_between(start: str, end: str) -> str:
    """Return the exact seconds between two TIMESTAMP_NTZ values, regardless of the session time zone."""
    return f"CAST({end} - {start} AS DECIMAL(20, 6))"


def date_parts(date_expr: str) -> dict[str, str]:
    """Return the calendar attributes of a date. The week is the ISO week, but the year is the calendar year."""
    parts = {
        "year": f"year({date_expr})",
        "month": f"month({date_expr})",
        "day": f"dayofmonth({date_expr})",
        "day_of_week": day_of_week(date_expr),
        "iso_week": f"weekofyear({date_expr})",
    }
    return {name: f"CAST({part} AS BIGINT)" for name, part in parts.items()}


@dataclass(frozen=True)
class BusinessYear:
    """A calendar year used for planning, and the full Monday-to-Sunday weeks within it."""

    number: int

    def __str__(self) -> str:
        return str(self.number)

    @property
    def first_day(self) -> date:
        return date(self.number, 1, 1)

    @property
    def last_day(self) -> date:
        return date(self.number, 12, 31)

    @property
    def days(self) -> int:
        return (self.last_day - self.first_day).days + 1

    @property
    def first_monday(self) -> date:
        return self.first_day + timedelta(days=-self.first_day.weekday() % 7)

    @property
    def weeks(self) -> int:
        return ((self.last_day - self.first_monday).days + 1) // 7

    @property
    def dates(self) -> list[date]:
        return [self.first_day + timedelta(days=offset) for offset in range(self.days)]

    @property
    def month_ends(self) -> list[date]:
        return [day for day in self.dates if (day + timedelta(days=1)).day == 1]

    def holds(self, date_expr: str) -> str:
        """Return a predicate that is true if the date falls within the year."""
        return f"({date_expr} >= DATE'{self.first_day}' AND {date_expr} <= DATE'{self.last_day}')"

    def weeks_hold(self, date_expr: str) -> str:
        """Return a predicate that is true if the date falls within one of the year's full weeks."""
        end = self.first_monday + timedelta(weeks=self.weeks)
        return (
            f"({date_expr} >= DATE'{self.first_monday}' AND {date_expr} < DATE'{end}')"
        )

    def day_index(self, date_expr: str) -> str:
        """Return the zero-based day offset from the start of the year."""
        return f"datediff({date_expr}, DATE'{self.first_day}')"

    def week_index(self, date_expr: str) -> str:
        """Return the zero-based week offset from the first full week. Earlier dates give negative offsets."""
        return (
            f"CAST(floor(datediff({date_expr}, DATE'{self.first_monday}') / 7) AS INT)"
        )

    def week_start(self, week_expr: str) -> str:
        """Return the Monday of the week with the given ``week_index``."""
        return f"date_add(DATE'{self.first_monday}', 7 * {week_expr})"


BUSINESS_YEAR = BusinessYear(2025)
