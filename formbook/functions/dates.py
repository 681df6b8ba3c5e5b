"""Date parsing, UTC conversion and season labels, all independent of the session time zone."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SEASON_START_MONTH = 8

# Date formats used by the feeds. Spark's parsers also accept padding, partial dates and trailing
# text, so the full string is validated against these patterns first.
_YEAR = r"(?!0000)\d{4}"
_CLOCK = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME = _CLOCK + r":[0-5]\d"
_ISO_UTC = rf"\A{_YEAR}-\d\d-\d\d(?: {_TIME}|T{_TIME}Z?)?\z"
_ISO_OFFSET = rf"\A{_YEAR}-\d\d-\d\dT{_TIME}[+-]{_CLOCK}\z"
_MONTH_FIRST = rf"\A(\d\d)/(\d\d)/({_YEAR}) ({_TIME})\z"


def normalize_utc(text: Column) -> Column:
    """Parse an ISO date string as a UTC ``timestamp_ntz``, applying its offset if present."""
    wall_clock = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    offset = F.substring(text, 20, 6).try_cast("interval hour to minute")
    return F.when(text.rlike(_ISO_UTC), wall_clock).when(
        text.rlike(_ISO_OFFSET), wall_clock - offset
    )


def parse_dates(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a feed date string as a UTC timestamp; invalid dates and unknown formats return null.

    Supported formats are ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss``, ``MM/dd/yyyy HH:mm:ss`` and
    ``yyyy-MM-ddTHH:mm:ss`` with an optional ``Z`` or offset. ``formats`` lists additional Spark
    datetime patterns without a time zone, tried in order as fallbacks.
    """
    month_first = F.regexp_replace(text, _MONTH_FIRST, "$3-$1-$2 $4").try_cast(
        "timestamp_ntz"
    )
    return F.coalesce(
        normalize_utc(text),
        F.when(text.rlike(_MONTH_FIRST), month_first),
        *[_parse_with_pattern(text, pattern) for pattern in formats],
    )


def _parse_with_pattern(text: Column, pattern: str) -> Column:
    return to_utc_timestamp_ntz(
        F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
    )


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a UTC ``timestamp_ntz``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def parse_utc_date(text: Column) -> Column:
    """Parse a feed date string as a UTC date, returning null if it cannot be parsed."""
    return format_dates(parse_dates(text))


def format_dates(timestamp: Column, pattern: str | None = None) -> Column:
    """Truncate a timestamp to a date, optionally formatted with a Spark datetime ``pattern``."""
    day = timestamp.cast("date")
    if not pattern:
        return day
    # Avoid date_format: it converts via midnight in the session time zone, where the date may not exist.
    return F.get_json_object(F.to_json(F.array(day), {"dateFormat": pattern}), "$[0]")


def request_date(day: Column) -> Column:
    """Format a date as ``MM/dd/yyyy`` for log feed requests."""
    text = F.format_string(
        "%02d/%02d/%04d", F.month(day), F.dayofmonth(day), F.year(day)
    )
    return F.when(day.isNotNull(), text)


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return F.date_sub(day, F.weekday(day))


def season_label(day: Column) -> Column:
    """Return the season label for a date, e.g. ``2024-25``. Seasons start on 1 August."""
    start_year = F.year(F.add_months(day, 1 - SEASON_START_MONTH))
    suffix = F.lpad(((start_year + 1) % 100).cast("string"), 2, "0")
    return F.concat(start_year.cast("string"), F.lit("-"), suffix)


def season_start(day: date) -> date:
    """Return the start date of the season containing ``day``."""
    return date(day.year - (day.month < SEASON_START_MONTH), SEASON_START_MONTH, 1)


def seasons_in_window(start: date, end: date) -> list[str]:
    """Return the labels of all seasons overlapping a date range, as literals for partition pruning."""
    years = range(season_start(start).year, season_start(end).year + 1)
    return [f"{year}-{str(year + 1)[-2:]}" for year in years]
