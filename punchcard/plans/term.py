"""The reporting term: the calendar span whose days and weeks are reported.

Weekly grids (every roster student for every week) and day calendars need a
span that does not depend on which days happen to have punches. The default
is the autumn term of the 2024 school year, Monday 2024-09-02 to Sunday
2025-01-12 (19 weeks); jobs take another ``Term`` as a parameter.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Term:
    first_day: date
    last_day: date

    @property
    def first_monday(self) -> date:
        return self.first_day - timedelta(days=self.first_day.weekday())

    @property
    def last_monday(self) -> date:
        return self.last_day - timedelta(days=self.last_day.weekday())

    @property
    def weeks(self) -> int:
        return (self.last_monday - self.first_monday).days // 7 + 1


AUTUMN_2024 = Term(date(2024, 9, 2), date(2025, 1, 12))
