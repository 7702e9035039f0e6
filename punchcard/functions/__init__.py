"""Column expressions shared by the operators: text cleaning and wall-clock time."""

from punchcard.functions.text import clean_cell, clean_text, strip_all_space, trimmed_or_null
from punchcard.functions.timeparts import (
    iso_weekday,
    minute_floor,
    minute_of_day,
    ntz_at_minute,
    seconds_between,
    week_monday,
    whole_minutes_between,
)

__all__ = [
    "clean_cell",
    "clean_text",
    "strip_all_space",
    "trimmed_or_null",
    "iso_weekday",
    "minute_floor",
    "minute_of_day",
    "ntz_at_minute",
    "seconds_between",
    "week_monday",
    "whole_minutes_between",
]
