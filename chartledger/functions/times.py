"""Timestamp parsing and conversion to the reporting calendar.

Every timestamp in the library is a ``timestamp_ntz`` in UTC, and nothing here depends on the
session time zone. The functions take column names. The parsers never raise: invalid input
returns null.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc

REPORTING_ZONE = "America/Chicago"

# English day and month abbreviations used in feed timestamps.
_WEEKDAYS = "Mon|Tue|Wed|Thu|Fri|Sat|Sun"
_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

_YEAR = r"(?!0000)\d{4}"
_HOUR = r"(?:[01]\d|2[0-3])"
_TIME_OF_DAY = rf"{_HOUR}:[0-5]\d:[0-5]\d"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_ISO_ZONE = rf"(?:Z|[+-]{_HOUR}:[0-5]\d)"
_ISO_TIME = rf"^({_ISO_DATE}[T ]{_TIME_OF_DAY}(?:\.\d{{1,6}})?){_ISO_ZONE}?\z"
_FEED_TIME = rf"^(?:{_WEEKDAYS}), \d\d? (?:{_MONTHS}) {_YEAR} {_TIME_OF_DAY} [+-]{_HOUR}[0-5]\d\z"

_EPOCH = "TIMESTAMP_NTZ'1970-01-01'"


def _parse_int_sql(column: str, position: int, length: int = 2) -> str:
    return f"try_cast(substring({column}, {position}, {length}) AS int)"


def _parse_utc_offset_sql(column: str, sign_position: int) -> str:
    """Return SQL that parses the trailing UTC offset, or yields zero if there is no sign at ``sign_position``."""
    minutes = f"{_parse_int_sql(column, sign_position + 1)} * 60 + {_parse_int_sql(column, -2)}"
    signed_minutes = f"CASE substring({column}, {sign_position}, 1) WHEN '+' THEN {minutes} WHEN '-' THEN -({minutes}) ELSE 0 END"
    return f"make_dt_interval(0, 0, {signed_minutes})"


def _parse_ingestion_time_sql(column: str) -> str:
    return f"try_cast(regexp_extract({column}, r'{_ISO_TIME}', 1) AS timestamp_ntz) - {_parse_utc_offset_sql(column, -6)}"


def feed_time(column: str) -> Column:
    """The UTC time of a text like ``Mon, 9 Mar 2026 05:10:00 +0000``; the weekday need not fit."""
    # The day has one or two digits, so the other fields are indexed from the end of the string.
    month = (
        f"int(array_position(split('{_MONTHS}', '[|]'), substring({column}, -23, 3)))"
    )
    fields = [
        _parse_int_sql(column, -19, 4),
        month,
        *[_parse_int_sql(column, position) for position in (6, -14, -11, -8)],
    ]
    local_ts = f"try_make_timestamp_ntz({', '.join(fields)})"
    return expr(
        f"IF({column} RLIKE r'{_FEED_TIME}', {local_ts} - {_parse_utc_offset_sql(column, -5)}, NULL)"
    )


def ingestion_time(column: str) -> Column:
    """Parse an ISO timestamp to UTC. Fractional seconds are optional, and the zone defaults to UTC."""
    return expr(_parse_ingestion_time_sql(column))


def names_zone(column: str) -> Column:
    """Return whether an ISO timestamp ends in ``Z`` or a UTC offset."""
    return expr(rf"{column} RLIKE r'{_ISO_ZONE}\z'")


def full_date(column: str) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date. A plain cast would also accept ``YYYY`` or ``YYYY-MM``."""
    return expr(
        rf"IF({column} RLIKE r'^{_ISO_DATE}\z', try_cast({column} AS date), NULL)"
    )


def utc_literal(timestamp: datetime) -> Column:
    """Create a literal column from a naive ``datetime`` in UTC."""
    return expr(f"TIMESTAMP_NTZ'{timestamp.isoformat()}'")


def to_utc_ntz(column: str) -> Column:
    """Convert a zone-aware Spark timestamp, such as a file's modification time, to a UTC ``timestamp_ntz``."""
    return expr(f"timestampadd(MICROSECOND, unix_micros({column}), {_EPOCH})")


def epoch_micros(column: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return expr(f"bigint(CAST({column} - {_EPOCH} AS decimal(18, 6)) * 1000000)")


def iso_text(column: str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS.ffffff+00:00``."""
    whole_seconds = f"replace(substring(string({column}), 1, 19), ' ', 'T')"
    return expr(
        f"{whole_seconds} || '.' || rpad(substring(string({column}), 21), 6, '0') || '+00:00'"
    )


def local_date(column: str) -> Column:
    """Return a timestamp's date in the reporting time zone, accounting for daylight saving time."""
    # Several times faster than convert_timezone, which looks up both zones for every row.
    local_ts = f"from_utc_timestamp(timestamp_seconds(bigint({column} - {_EPOCH})), '{REPORTING_ZONE}')"
    return expr(f"date_from_unix_date(int(floor(unix_seconds({local_ts}) / 86400)))")


def local_week(column: str) -> Column:
    """Return the Monday that starts a timestamp's week in the reporting time zone."""
    return trunc(local_date(column), "week")


def ingestion_date(column: str) -> Column:
    """Derive a load's reporting date from its ``ingested_at`` string."""
    return local_date(_parse_ingestion_time_sql(column))
