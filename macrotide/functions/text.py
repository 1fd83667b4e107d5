"""Text helpers shared by the sheet and page operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White-space characters removed from both ends of text: ASCII space and controls, the Unicode
# line/paragraph separators and the no-break and typographic spaces (those str.strip() removes).
WHITESPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(c: Column) -> Column:
    """Trim white space, newlines included, from both ends."""
    return F.btrim(c, F.lit(WHITESPACE))


def clean_column_name(c: Column) -> Column:
    """Header text to a safe column name.

    Trim; each space and '-' becomes '_'; '(', ')', '[' and ']' are deleted; '%' becomes 'pct'.
    Case and other characters are kept: '% Oil' -> 'pct_Oil', 'Year-Month' -> 'Year_Month'.
    """
    t = strip_ws(c)
    t = F.regexp_replace(t, r"[ \-]", "_")
    t = F.regexp_replace(t, r"[()\[\]]", "")
    return F.regexp_replace(t, "%", "pct")
