"""Date and time expressions that are independent of the session and system time zones."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_format,
    expr,
    lit,
    regexp_replace,
    substring,
    timestamp_add,
    unix_micros,
)

from feedmirror.functions.text import null_unless_matches

BUSINESS_TIMEZONE = "Europe/Moscow"

_ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def local_stamp(timestamp: Column | str, timezone: str = BUSINESS_TIMEZONE) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss in `timezone`, truncating fractional seconds."""
    return substring(_to_local_timestamp(timestamp, timezone).cast("string"), 1, 19)


def to_local_date(timestamp: Column | str, timezone: str = BUSINESS_TIMEZONE) -> Column:
    """Convert a timestamp to its local date in `timezone`."""
    return _to_local_timestamp(timestamp, timezone).cast("date")


def _to_local_timestamp(timestamp: Column | str, timezone: str) -> Column:
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)
    return convert_timezone(lit("UTC"), lit(timezone), utc)


def format_date_token(date: Column) -> Column:
    """Format a date as the yyMMdd token used in file names."""
    return date_format(date, "yyMMdd")


def parse_date_token(token: Column) -> Column:
    """Parse a six-digit yyMMdd token as a date in the year 20yy. Return null for invalid input."""
    return regexp_replace(
        null_unless_matches(token, "[0-9]{6}"), "(..)(..)(..)", "20$1-$2-$3"
    ).try_cast("date")


def parse_iso_date(text: Column | str) -> Column:
    """Parse a date in strict yyyy-MM-dd format. Return null for other formats and invalid dates."""
    return null_unless_matches(text, _ISO_DATE_PATTERN).try_cast("date")


def parse_year_month(col_name: str) -> Column:
    """Parse a column with `parse_iso_date` and return its month as yyyy-MM."""
    return substring(parse_iso_date(col_name).cast("string"), 1, 7)
