"""Study periods and their thresholds.

A rule names a period (``morning``, ``evening``), its display label, its
window in minutes after midnight (start included, end excluded) and the least
session length that counts. The default rules are the morning window 06:00 to
12:00 with at least 45 minutes and the evening window 18:00 to 23:00 with at
least 60 minutes.

Rules are configuration, a handful of rows. They are read once, behind a size
check, and turned into literal ``CASE WHEN`` expressions so that labelling a
punch is a constant-folded, code-generated comparison and needs no join. The
size is bounded by the rules themselves: periods may not overlap and are whole
minutes of one day, so there can be at most 1,440 of them; a larger table is
malformed and refused before anything is collected beyond that bound.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The default study periods: period, label, start minute, end minute, least minutes.
DEFAULT_RULES = (
    ("morning", "早自习", 360, 720, 45),
    ("evening", "晚自习", 1080, 1380, 60),
)


@dataclass(frozen=True)
class Rule:
    period: str
    label: str
    start_minute: int
    end_minute: int
    min_minutes: int


@dataclass(frozen=True)
class Rules:
    """An ordered set of non-overlapping study periods."""

    rules: tuple[Rule, ...]

    @staticmethod
    def default() -> "Rules":
        return Rules(tuple(Rule(*r) for r in DEFAULT_RULES))

    @staticmethod
    def from_table(rules_df: DataFrame) -> "Rules":
        rows = rules_df.select("period", "label", "start_minute", "end_minute", "min_minutes").collect()
        out = Rules(tuple(sorted((Rule(*r) for r in rows), key=lambda r: r.start_minute)))
        out.validate()
        return out

    def validate(self) -> None:
        seen: set[str] = set()
        prev_end = -1
        for r in self.rules:
            if r.period in seen:
                raise ValueError(f"period {r.period!r} defined twice")
            seen.add(r.period)
            if not (0 <= r.start_minute < r.end_minute <= 1440):
                raise ValueError(f"rule {r.period!r} must lie within one day")
            if r.start_minute < prev_end:
                raise ValueError(f"rule {r.period!r} overlaps the previous period")
            prev_end = r.end_minute

    def widened(self, variant: str) -> "Rules":
        """The same rules with another reading of the period end.

        ``half_open`` is the rule as written (start <= m < end); ``end_minute``
        counts the end minute as inside (start <= m <= end); ``end_hour`` counts
        the whole end hour as inside (start <= m < end + 60).
        """
        extra = {"half_open": 0, "end_minute": 1, "end_hour": 60}[variant]
        return Rules(
            tuple(
                Rule(r.period, r.label, r.start_minute, min(r.end_minute + extra, 1440), r.min_minutes)
                for r in self.rules
            )
        )

    def period_of(self, minute: Column) -> Column:
        """Period name for a minute of the day, null outside every window."""
        expr = None
        for r in self.rules:
            cond = (minute >= r.start_minute) & (minute < r.end_minute)
            expr = F.when(cond, F.lit(r.period)) if expr is None else expr.when(cond, F.lit(r.period))
        return expr if expr is not None else F.lit(None).cast("string")

    def _by_period(self, period: Column, attr: str, cast: str) -> Column:
        expr = None
        for r in self.rules:
            value = F.lit(getattr(r, attr))
            cond = period == F.lit(r.period)
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        return (expr if expr is not None else F.lit(None)).cast(cast)

    def label_of(self, period: Column) -> Column:
        return self._by_period(period, "label", "string")

    def min_minutes_of(self, period: Column) -> Column:
        return self._by_period(period, "min_minutes", "int")

    def start_minute_of(self, period: Column) -> Column:
        return self._by_period(period, "start_minute", "int")

    def end_minute_of(self, period: Column) -> Column:
        return self._by_period(period, "end_minute", "int")

    @property
    def periods(self) -> list[str]:
        return [r.period for r in self.rules]
