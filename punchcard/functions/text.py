"""Text cleaning as Spark Column expressions.

Attendance exports and rosters carry invisible characters: zero-width spaces,
byte-order marks, no-break and ideographic spaces, stray tabs and line breaks.
Two spellings of one name must compare equal after cleaning, so every name,
header label and cell goes through these expressions before it is compared.
All of them are built-in regular-expression functions, so they run inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode general category Cf: format characters such as U+200B, U+200D, U+FEFF.
FORMAT_CHARS = r"\p{Cf}"
# Unicode categories Z (separators, including U+00A0 and U+3000) and Cc (controls).
SPACE_OR_CONTROL_RUN = r"[\p{Z}\p{Cc}]+"
# A run of separators or controls that holds at least one line break.
LINE_BREAK_RUN = r"[\p{Z}\p{Cc}]*[\r\n][\p{Z}\p{Cc}]*"
# A run of separators or controls without a line break.
INLINE_SPACE_RUN = r"[\p{Z}\p{Cc}&&[^\n]]+"
# Visible ASCII characters with single spaces or line breaks between them.
PLAIN_CELL = r"^[!-~]++(?:[ \n][!-~]++)*+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Delete format characters, turn each run of white space or control
    characters into one space, trim, and map the empty string to null.

    Letters are left as they are (no case folding), and the function is
    idempotent: cleaning a cleaned value changes nothing.
    """
    s = F.regexp_replace(_col(c), F.lit(FORMAT_CHARS), F.lit(""))
    s = F.regexp_replace(s, F.lit(SPACE_OR_CONTROL_RUN), F.lit(" "))
    s = F.trim(s)
    return F.nullif(s, F.lit(""))


def has_text(c: Column | str) -> Column:
    """Whether anything is left of a text after ``clean_text``; false or null if not."""
    return _col(c).rlike(r"[^\p{Z}\p{Cc}\p{Cf}]")


def clean_cell(c: Column | str) -> Column:
    """Clean a spreadsheet cell but keep line breaks as separators.

    A cell lists one clock time per line. Cleaning as in ``clean_text`` would
    turn the breaks into spaces, which is harmless for tokenising but loses the
    layout, so here every run of white space that holds a line break becomes a
    single ``\\n`` and every other run a single space. Cells of visible ASCII
    characters with single breaks, which is nearly every one, are clean already.
    """
    s = F.regexp_replace(_col(c), F.lit(FORMAT_CHARS), F.lit(""))
    s = F.regexp_replace(s, F.lit(LINE_BREAK_RUN), F.lit("\n"))
    s = F.regexp_replace(s, F.lit(INLINE_SPACE_RUN), F.lit(" "))
    s = F.regexp_replace(s, F.lit(r"^[ \n]+|[ \n]+$"), F.lit(""))
    return F.when(_col(c).rlike(PLAIN_CELL), _col(c)).otherwise(F.nullif(s, F.lit("")))


def strip_all_space(c: Column | str) -> Column:
    """Remove every white-space, separator, control and format character.

    Used for student numbers, which are digits with leading zeros that users
    pad or break with spaces; the empty result becomes null.
    """
    s = F.regexp_replace(_col(c), F.lit(r"[\p{Z}\p{Cc}\p{Cf}\s]+"), F.lit(""))
    return F.nullif(s, F.lit(""))


# Surrounding white-space, control and format characters.
EDGE_SPACE = r"^[\p{Z}\p{Cc}\p{Cf}\s]+|[\p{Z}\p{Cc}\p{Cf}\s]+$"


def trimmed_or_null(c: Column | str) -> Column:
    """Trim surrounding white-space, control and format characters; blank becomes null.

    Values that begin and end with a visible ASCII character, which is nearly
    every student number, skip the regular expression.
    """
    col = _col(c)
    first = F.substring(col, 1, 1)
    last = F.substring(col, -1, 1)
    plain = (first >= F.lit("!")) & (first <= F.lit("~")) & (last >= F.lit("!")) & (last <= F.lit("~"))
    slow = F.nullif(F.regexp_replace(col, F.lit(EDGE_SPACE), F.lit("")), F.lit(""))
    return F.when(plain, col).otherwise(slow)
