"""Normalise payment fields that senders format inconsistently. Stored values are never changed."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate, trim, upper

from feedmirror.functions.dates import parse_iso_date
from feedmirror.functions.text import null_if_empty

# Uppercase Cyrillic homoglyphs that senders confuse with the corresponding Latin letters below.
CYRILLIC_HOMOGLYPHS = "АВЕКМНОРСТХ"
LATIN_LETTERS = "ABEKMHOPCTX"


def normalize_kind(col_name: str = "vd") -> Column:
    """Trim and uppercase the payment kind and map Cyrillic homoglyphs to Latin. Return null if it is blank."""
    return null_if_empty(
        translate(upper(trim(col_name)), CYRILLIC_HOMOGLYPHS, LATIN_LETTERS)
    )


def normalize_date(col_name: str = "d") -> Column:
    """Trim and parse a date in yyyy-MM-dd or dd.MM.yyyy format. Return null for anything else."""
    return parse_iso_date(
        regexp_replace(
            trim(col_name), r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z", "$3-$2-$1"
        )
    )
