"""Parse feed file names of the form `<prefix>_<sender>_<yyMMdd>_<serial>.xml`. Malformed names yield nulls."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, date_add, get, lit, replace, split

from feedmirror.functions.dates import parse_date_token

# Prefixes of the files that are loaded, and of those that are only fetched.
LOADED_PREFIXES = ("SZN",)
FETCH_ONLY_PREFIXES = ("PFR",)


def token(position: int, col_name: str = "file_name") -> Column:
    return get(split(col_name, "_"), position)


def prefix(col_name: str = "file_name") -> Column:
    return token(0, col_name)


def sender(col_name: str = "file_name") -> Column:
    return token(1, col_name)


def file_date(col_name: str = "file_name") -> Column:
    return parse_date_token(token(2, col_name))


def is_xml(col_name: str = "file_name") -> Column:
    return col(col_name).endswith(".xml")


def is_feed_file(
    prefixes: Sequence[str] = LOADED_PREFIXES, col_name: str = "file_name"
) -> Column:
    """Check whether the file name has an XML extension, one of the given prefixes and a valid date."""
    return (
        is_xml(col_name)
        & prefix(col_name).isin(*prefixes)
        & file_date(col_name).isNotNull()
    )


def is_in_load_range(
    start_date: str, end_date: str, prefixes: Sequence[str] = LOADED_PREFIXES
) -> Column:
    """Check whether the file is a feed file with a load date in the given range, inclusive."""
    return (
        is_xml() & prefix().isin(*prefixes) & load_date().between(start_date, end_date)
    )


def load_date(col_name: str = "file_name") -> Column:
    """Return the file's load date as a string. Each run loads the previous day's files."""
    return date_add(file_date(col_name), 1).cast("string")


def source_label(col_name: str = "file_name") -> Column:
    """Return the label that identifies the source file in stored rows."""
    return replace(col_name, lit(".xml"), lit("_raw"))
