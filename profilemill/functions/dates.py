"""Date and age expressions. All use UTC, regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    pmod,
    regexp_replace,
    timestamp_millis,
    trunc,
    unix_millis,
    unix_seconds,
    when,
    year,
)

# The API's timestamp format, such as 1990-03-07T04:05:06.789Z, with one to three fractional digits.
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,3}Z\z"
# Regex replacements that convert other date formats to the API's. Slash-separated dates are read as dd/MM/yyyy.
_DATE_FORMAT_REWRITES = {
    r"\A(\d\d)/(\d\d)/(\d{4})\z": "$3-$2-$1T00:00:00.000Z",
    r"\A(\d{4}-\d\d-\d\d)\z": "$1T00:00:00.000Z",
    r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)Z\z": "$1.000Z",
    r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3})\d{1,6}Z\z": "$1Z",
}
_TIMEZONE_PATTERN = r":\d\d?(?:\.\d*)?\s*[A-Za-z+-]"
_SECONDS_PER_DAY = 86_400


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a timestamp in the API's format, returning null for other formats and invalid dates."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def normalize_date_string(text: Column) -> Column:
    """Convert date-only strings and timestamps with missing or excess fractional digits to the API's format.

    Other strings are returned unchanged.
    """
    for pattern, replacement in _DATE_FORMAT_REWRITES.items():
        text = regexp_replace(text, pattern, replacement)
    return text


def parse_stored_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp, assuming UTC if it has no time zone. Return null for other strings."""
    utc_text = concat(text.try_cast("timestamp_ntz").cast("string"), lit("Z"))
    return (
        when(text.rlike(_TIMEZONE_PATTERN), text)
        .otherwise(utc_text)
        .try_cast("timestamp")
    )


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def time_bucket(instant: Column, width: timedelta) -> Column:
    """Return the bucket index of ``instant``, counting buckets of ``width`` (whole seconds) from the Unix epoch."""
    return floor(unix_seconds(instant) / int(width.total_seconds()))


def utc_date(instant: Column) -> Column:
    return date_from_unix_date(time_bucket(instant, timedelta(days=1)).cast("int"))


def utc_year(instant: Column) -> Column:
    return year(utc_date(instant))


def utc_month(instant: Column) -> Column:
    """Truncate ``instant`` to the first day of its month."""
    return trunc(utc_date(instant), "month")


def date_parts(instant: Column) -> dict[str, Column]:
    """Return the year, month, day, hours and minutes as strings without leading zeros."""
    day = utc_date(instant)
    second_of_day = pmod(unix_seconds(instant), lit(_SECONDS_PER_DAY))
    parts = {
        "year": year(day),
        "month": month(day),
        "day": dayofmonth(day),
        "hours": floor(second_of_day / 3600),
        "minutes": floor(second_of_day / 60) % 60,
    }
    return {name: part.cast("string") for name, part in parts.items()}


def insertion_time(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to milliseconds to match the precision of the stores."""
    return timestamp_millis(unix_millis(timestamp))


def calendar_age(birth_timestamp: Column, as_of: Column) -> Column:
    """Return the difference in calendar years. The result ignores the birthday and may be negative."""
    return utc_year(as_of) - utc_year(birth_timestamp)


def exact_age(birth_timestamp: Column, as_of: Column) -> Column:
    """Return the age in completed years on the ``as_of`` date, or null if the birth date is later.

    A 29 February birthday is treated as 1 March in non-leap years.
    """
    birth_date = utc_date(birth_timestamp)
    as_of_date = utc_date(as_of)
    is_before_birthday = _month_and_day(as_of_date) < _month_and_day(birth_date)
    return when(
        birth_date <= as_of_date,
        year(as_of_date) - year(birth_date) - is_before_birthday.cast("int"),
    )


def decade(years: Column) -> Column:
    """Round a year or an age down to a multiple of ten."""
    return years - pmod(years, lit(10))


def _month_and_day(day: Column) -> Column:
    return month(day) * 100 + dayofmonth(day)
