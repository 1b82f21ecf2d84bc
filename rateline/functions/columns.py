"""Column expressions shared by every job.

Each function returns a native Spark ``Column``; nothing here runs Python per row.
All time arithmetic is done on epoch numbers so that results never depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Allowed star values: 0.5 to 5 in half steps.
VALID_RATINGS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

# 1995-01-01 00:00:00 UTC; no rating of the service can be older.
EARLIEST_RATING_TIME = 788918400

# Epoch seconds of the first Sunday 00:00 UTC after the epoch (1970-01-04), and one week.
FIRST_SUNDAY = 259200
WEEK_SECONDS = 604800

# The nineteen standard genre tags, and the placeholder allowed on its own.
STANDARD_GENRES = [
    "Action", "Adventure", "Animation", "Children", "Comedy", "Crime", "Documentary",
    "Drama", "Fantasy", "Film-Noir", "Horror", "IMAX", "Musical", "Mystery", "Romance",
    "Sci-Fi", "Thriller", "War", "Western",
]
NO_GENRES = "(no genres listed)"

# \z is the very end; $ would also match before a last line break.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_BLANKS = " \t"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_chars(c: str | Column, chars: str = _BLANKS) -> Column:
    """Remove the given characters from both ends."""
    return F.btrim(col(c), F.lit(chars))


def parse_long(c: str | Column) -> Column:
    """Base-10 64-bit integer with an optional sign; anything else (or overflow) is null."""
    c = col(c)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("bigint"))


def parse_decimal(c: str | Column) -> Column:
    """Plain decimal number such as '4', '4.5' or '.5'; anything else is null."""
    c = col(c)
    return F.when(c.rlike(_DECIMAL_TEXT), c.try_cast("double"))


def is_valid_rating(c: str | Column) -> Column:
    return col(c).isin(VALID_RATINGS)


def epoch_to_timestamp(c: str | Column) -> Column:
    """Epoch seconds to a UTC instant, exactly (no rounding)."""
    return F.timestamp_seconds(col(c))


def week_start_seconds(c: str | Column) -> Column:
    """Epoch seconds of the Sunday 00:00 UTC nearest to ``c``; a tie goes to the later Sunday."""
    x = col(c)
    shifted = x + F.lit(WEEK_SECONDS // 2 - FIRST_SUNDAY)
    return x - F.pmod(shifted, F.lit(WEEK_SECONDS)) + F.lit(WEEK_SECONDS // 2)


def round_to_week(c: str | Column) -> Column:
    """Rating time rounded to the nearest Sunday midnight, as a timestamp."""
    return F.timestamp_seconds(week_start_seconds(c))


DAY_SECONDS = 86400


def utc_weekday(c: str | Column) -> Column:
    """Day of the week of epoch seconds in UTC, 1 for Sunday to 7 for Saturday.

    The epoch day 0 (1970-01-01) was a Thursday, day 5 in this numbering."""
    day = F.floor(col(c) / F.lit(DAY_SECONDS))
    return (F.pmod(day + F.lit(4), F.lit(7)) + F.lit(1)).cast("int")


def utc_hour(c: str | Column) -> Column:
    """Hour of the day (0 to 23) of epoch seconds in UTC."""
    return F.floor(F.pmod(col(c), F.lit(DAY_SECONDS)) / F.lit(3600)).cast("int")


def release_year(title: str | Column) -> Column:
    """The four characters before the last one of the title, when all are digits."""
    t = col(title)
    n = F.char_length(t)
    four = F.substring(t, -5, 4)
    return F.when((n >= 5) & four.rlike("^[0-9]{4}$"), four.cast("int"))


def split_fixed(c: str | Column, delimiter: str = "::", n: int = 3) -> list[Column]:
    """Exactly ``n`` fields: cut at the first ``n - 1`` delimiters, missing fields empty."""
    parts = F.split(col(c), _regex_literal(delimiter), n)
    return [F.coalesce(F.get(parts, i), F.lit("")) for i in range(n)]


def replace_delimiter(c: str | Column, delimiter: str = "::", replacement: str = "\t") -> Column:
    """Replace every delimiter, scanning left to right without overlap."""
    return F.regexp_replace(col(c), _regex_literal(delimiter), F.lit(replacement))


def genre_tags(genres: str | Column) -> Column:
    """Array of pipe-separated tags, keeping empty tags; null stays null."""
    return F.split(col(genres), r"\|", -1)


def whole_seconds_between(later_ts: str | Column, earlier_epoch: str | Column) -> Column:
    """Seconds from epoch value ``earlier_epoch`` to timestamp ``later_ts``, rounded down."""
    return F.unix_seconds(col(later_ts)) - col(earlier_epoch)


def later_than(later_ts: str | Column, earlier_epoch: str | Column, seconds: float) -> Column:
    """True when the timestamp is more than ``seconds`` after the epoch value (exact, in micros)."""
    micros = int(round(seconds * 1_000_000))
    return (F.unix_micros(col(later_ts)) - col(earlier_epoch) * F.lit(1_000_000)) > F.lit(micros)


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    days = F.floor(F.unix_seconds(col(ts)) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def _regex_literal(text: str) -> str:
    special = set(r".^$*+?()[]{}|\/")
    return "".join("\\" + ch if ch in special else ch for ch in text)
