"""Date and time expressions. Timestamps are `timestamp_ntz` in UTC, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    datediff,
    extract,
    find_in_set,
    floor,
    hour,
    lit,
    lower,
    make_dt_interval,
    minute,
    regexp_extract,
    regexp_replace,
    rpad,
    try_to_timestamp,
    unix_date,
    unix_micros,
    when,
)

from staffweave.functions.columns import ColumnOrName, as_column, reusable
from staffweave.functions.text import SPACE, trimmed

MIN_PLAUSIBLE_DATE = datetime(1970, 1, 1)
DAYS_PER_YEAR = 365.25
MICROSECONDS_PER_DAY = 86_400_000_000

_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_EXCEL_EPOCH = datetime(1899, 12, 30)
_YEAR = "(?!0000)[0-9]{4}"
_TIME = "[0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]+)?"
_OFFSET = "[+-](?:[01][0-9]|2[0-3]):[0-5][0-9]"


def _anchor_pattern(pattern: str) -> str:
    return rf"\A{SPACE}*{pattern}Z?{SPACE}*\z"


_PLAIN_ISO = rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}(?:[T ]{_TIME}Z?)?\z"
_YEAR_MONTH_DAY = _anchor_pattern(f"({_YEAR}-[0-9]{{1,2}}-[0-9]{{1,2}})")
_MONTH_DAY_YEAR = _anchor_pattern(f"([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR})")
_DAY_MONTH_NAME_YEAR = _anchor_pattern(f"([0-9]{{1,2}})-([A-Za-z]{{3}})-({_YEAR})")
_DATE_AND_TIME = _anchor_pattern(
    f"({_YEAR}-[0-9]{{2}}-[0-9]{{2}}[T ]{_TIME})({_OFFSET})?"
)


@reusable
def moment(value: datetime) -> Column:
    """Return a `timestamp_ntz` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


@reusable
def parse_timestamp(
    text: ColumnOrName, further_formats: tuple[str, ...] = ()
) -> Column:
    """Parse `2019-3-5`, `03/05/2019`, `5-MAR-2019` or an ISO timestamp with optional fractional seconds and offset.

    Each format is matched by a regex before casting, because the cast alone would also accept a bare year or
    time of day. Remaining values fall back to `further_formats`, which are Spark datetime patterns without a
    time zone. Unrecognized formats and invalid dates return null.
    """
    text = as_column(text)

    def parse_iso(iso: Column) -> Column:
        return iso.try_cast("timestamp_ntz")

    day, month_name, year = (
        regexp_extract(text, _DAY_MONTH_NAME_YEAR, group) for group in (1, 2, 3)
    )
    month = find_in_set(lower(month_name), lit(_MONTHS))
    local_time, offset = (
        regexp_extract(text, _DATE_AND_TIME, group) for group in (1, 2)
    )
    utc_offset = rpad(offset, 6, "+00:00").cast("interval hour to minute")
    parsed = (
        when(text.rlike(_PLAIN_ISO), parse_iso(text))
        .when(text.rlike(_DATE_AND_TIME), parse_iso(local_time) - utc_offset)
        .when(
            text.rlike(_MONTH_DAY_YEAR),
            parse_iso(regexp_replace(text, _MONTH_DAY_YEAR, "$3-$1-$2")),
        )
        .when(
            text.rlike(_DAY_MONTH_NAME_YEAR),
            parse_iso(concat_ws("-", year, month, day)),
        )
        .when(
            text.rlike(_YEAR_MONTH_DAY),
            parse_iso(regexp_extract(text, _YEAR_MONTH_DAY, 1)),
        )
    )
    return coalesce(
        parsed, *(_parse_with_format(text, pattern) for pattern in further_formats)
    )


def _parse_with_format(text: Column, pattern: str) -> Column:
    instant = try_to_timestamp(
        concat(trimmed(text), lit(" +00:00")), lit(f"{pattern} XXX")
    )
    seconds = unix_micros(instant).cast("decimal(18,0)") / 1_000_000
    return moment(datetime(1970, 1, 1)) + make_dt_interval(secs=seconds)


def from_excel_serial(days: ColumnOrName) -> Column:
    """Convert an Excel serial date (days since 1899-12-30) to a timestamp, or null outside the years 1 to 9999."""
    days = as_column(days)
    whole_days = floor(days)
    seconds = ((days - whole_days) * 86_400).cast("decimal(18,6)")
    in_range = whole_days.between(
        (datetime.min - _EXCEL_EPOCH).days, (datetime.max - _EXCEL_EPOCH).days
    )
    return when(
        in_range,
        moment(_EXCEL_EPOCH) + make_dt_interval(whole_days.cast("int"), secs=seconds),
    )


@reusable
def is_implausible(timestamp: ColumnOrName, as_of: datetime) -> Column:
    """Return whether the timestamp is before 1970 or after `as_of`. Null input returns false."""
    return coalesce(
        ~as_column(timestamp).between(moment(MIN_PLAUSIBLE_DATE), moment(as_of)),
        lit(False),
    )


@reusable
def days_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return `end` minus `start` in whole days, rounded toward negative infinity: -1.5 days becomes -2."""
    end, start = as_column(end), as_column(start)
    calendar_days = datediff(end.cast("date"), start.cast("date"))
    return calendar_days - (end < start + make_dt_interval(calendar_days)).cast("int")


def elapsed_days(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return `end` minus `start` in fractional days."""
    return (
        day_number(end)
        - day_number(start)
        + (time_of_day(end) - time_of_day(start)) / MICROSECONDS_PER_DAY
    )


@reusable
def day_number(timestamp: ColumnOrName) -> Column:
    """Return the number of calendar days since 1970-01-01."""
    return unix_date(as_column(timestamp).cast("date"))


@reusable
def time_of_day(timestamp: ColumnOrName) -> Column:
    """Return the number of microseconds since midnight."""
    seconds = (hour(timestamp) * 60 + minute(timestamp)) * 60 + extract(
        lit("SECOND"), timestamp
    )
    return (seconds * 1_000_000).cast("long")


@reusable
def hour_number(timestamp: ColumnOrName) -> Column:
    """Return the number of whole hours since 1970-01-01."""
    return day_number(timestamp).cast("long") * 24 + hour(timestamp)


@reusable
def month_number(timestamp: ColumnOrName) -> Column:
    """Return an integer key that identifies the timestamp's year and month."""
    return F.year(timestamp) * 12 + F.month(timestamp)
