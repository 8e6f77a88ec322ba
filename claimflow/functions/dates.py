"""Date and time functions, independent of the session time zone. Malformed input returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Formats sent by the sources. Spark's casts are far more lenient, so a regex guards each cast.
_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"^{_YEAR}-\d\d-\d\d\z"
_DAY_FIRST_DATE = rf"^\d\d-\d\d-{_YEAR}\z"
_EVENT_TIME = rf"^{_YEAR}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_LEADING_DATE = (
    rf"^(?U:\s)*({_YEAR}(?:-\d\d?-\d\d?(?=[ T])|(?:-\d\d?){{0,2}}(?=(?U:\s)*\z)))"
)


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_day_first_date(text: Column) -> Column:
    """Parse a date in strict ``dd-MM-yyyy`` format."""
    return F.when(text.rlike(_DAY_FIRST_DATE), F.try_to_date(text, "dd-MM-yyyy"))


def parse_loose_date(text: Column) -> Column:
    """Parse a year-month-day date, allowing padding, missing leading zeros and a trailing time.

    A year or year-month value resolves to the first day of that period.
    """
    return F.regexp_extract(text, _LEADING_DATE, 1).try_cast("date")


def parse_event_time(text: Column) -> Column:
    """Parse a UTC timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format."""
    # A zone suffix costs a lookup per row, so omit it when the session time zone is already UTC.
    is_utc_session = F.current_timezone().isin("UTC", "Etc/UTC")
    utc_text = F.when(is_utc_session, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_EVENT_TIME), utc_text.try_cast("timestamp"))


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp down to the start of its UTC-aligned window of ``seconds``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / seconds) * seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def start_of_hour(day: Column, hour: Column) -> Column:
    """Return the UTC timestamp at which ``hour`` starts on ``day``, or null for an invalid hour."""
    seconds = (
        F.unix_date(day).cast("bigint") * SECONDS_PER_DAY
        + hour.cast("bigint") * SECONDS_PER_HOUR
    )
    return F.when(hour.between(0, 23), F.timestamp_seconds(seconds))
