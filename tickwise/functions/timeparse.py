"""Parsing candle time text.

A time is accepted when, after trimming white space, it reads
``YYYY-MM-DD HH:MM:SS`` (space or ``T`` between date and time), optionally
followed by a fraction of 1-6 digits and a ``Z``, and names a real date-time.
It is read as UTC. Everything else (empty text, other layouts, impossible
dates, bare epoch numbers) gives null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layout of a candle time, after trimming.
TIME_LAYOUT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$"

# White space trimmed from candle times: blank, tab, newline, carriage return,
# form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def trim_space(c: Column) -> Column:
    """Trim all leading and trailing white space, not only blanks."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def parse_timestamp(text: Column) -> Column:
    """Parse time text into a timestamp, keeping any fraction of a second.

    The layout is checked first; Spark's own string-to-timestamp cast then
    reads the value and rejects impossible dates and times.
    """
    t = trim_space(text)
    return F.when(t.rlike(TIME_LAYOUT), t.try_cast("timestamp"))


def epoch_seconds(text: Column) -> Column:
    """Whole epoch seconds of a time text, the fraction dropped; null if it does not parse."""
    return F.unix_seconds(parse_timestamp(text))
