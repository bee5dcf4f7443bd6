"""Column expressions shared by every job: parsing, time arithmetic and naming.

All of them are native Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# End of an open type-2 version.
OPEN_END = _dt.datetime(2999, 12, 31, 0, 0, 0)
# Watermark that means "nothing loaded yet, take everything".
LOAD_EVERYTHING = _dt.datetime(1900, 1, 1, 0, 0, 0)

# Exact names of the three dated feeds: feed name -> file-name pattern with the DDMMYYYY date as group 1.
FEED_FILE_PATTERNS = {
    "transactions": r"^transactions_([0-9]{8})\.txt$",
    "passport_blacklist": r"^passport_blacklist_([0-9]{8})\.xlsx$",
    "terminals": r"^terminals_([0-9]{8})\.xlsx$",
}

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def ts(value: _dt.datetime | _dt.date | str) -> Column:
    """A timestamp_ntz literal, built from text so no session time zone is involved."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(value).cast("timestamp_ntz")


def open_end() -> Column:
    return ts(OPEN_END)


def parse_file_date(name: Column | str, feed: str) -> Column:
    """The batch date of a feed file name at midnight, or NULL unless the name is exactly the feed's
    pattern with a real calendar date."""
    name = F.col(name) if isinstance(name, str) else name
    pattern = FEED_FILE_PATTERNS[feed]
    digits = F.regexp_extract(name, pattern, 1)  # empty, and so no date, for other names
    return F.call_function("try_to_date", digits, F.lit("ddMMyyyy")).cast("timestamp_ntz")


def classify_file_name(name: Column | str) -> tuple[Column, Column]:
    """(feed, file_date) of a drop-folder file name; both NULL when no feed pattern matches exactly."""
    feed = F.lit(None).cast("string")
    date = F.lit(None).cast("timestamp_ntz")
    for f in FEED_FILE_PATTERNS:
        d = parse_file_date(name, f)
        feed = F.when(d.isNotNull(), F.lit(f)).otherwise(feed)
        date = F.coalesce(d, date)
    return feed, date


def parse_time(text: Column | str) -> Column:
    """`yyyy-MM-dd HH:mm:ss` text to timestamp_ntz; NULL if the text is malformed or an impossible time."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(_TIME_TEXT), text.try_cast("timestamp_ntz"))


def amount_text(text: Column | str) -> Column:
    """Normalised money text: spaces between digits removed, first space-separated token, comma as point."""
    text = F.col(text) if isinstance(text, str) else text
    joined = F.regexp_replace(text, r"(?<=[0-9]) +(?=[0-9])", "")
    token = F.split(joined, " ").getItem(0)
    return F.translate(token, ",", ".")


_MONEY_TEXT = r"^[+-]?0*[0-9]{1,16}(\.[0-9]{1,2})?$"


def parse_amount(text: Column | str) -> Column:
    """Money text such as `1 046,40` or `12,5 RUB` to decimal(18,2); NULL if it is not a number with at
    most two decimals that fits decimal(18,2)."""
    return F.regexp_extract(amount_text(text), _MONEY_TEXT, 0).try_cast("decimal(18,2)")


def full_name(last: str = "last_name", first: str = "first_name", patronymic: str = "patronymic") -> Column:
    """Last, first and patronymic joined by single spaces; a NULL part reads as empty text."""
    return F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in (last, first, patronymic)])


def change_time(update_dt: str = "update_dt", create_dt: str = "create_dt") -> Column:
    return F.coalesce(F.col(update_dt), F.col(create_dt))


def just_before(c: Column) -> Column:
    """One second earlier: the end of a version whose successor starts at `c`."""
    return c - F.expr("INTERVAL 1 SECOND")


def epoch_seconds(c: Column | str) -> Column:
    """Whole seconds since 1970-01-01 of a timestamp_ntz, with no time-zone conversion."""
    c = F.col(c) if isinstance(c, str) else c
    return _seconds_between(F.expr(_EPOCH), c)


def _seconds_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("SECOND", start, end)


def seconds_apart(a: Column, b: Column) -> Column:
    return F.abs(_seconds_between(a, b))


def day_start(c: Column | str) -> Column:
    """Midnight of a timestamp_ntz's calendar day, still timestamp_ntz."""
    c = F.col(c) if isinstance(c, str) else c
    return F.to_date(c).cast("timestamp_ntz")


def format_time(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, TIME_FORMAT)
