"""Text normalisation and fingerprinting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    lower,
    md5,
    nullif,
    regexp_replace,
    struct,
    to_json,
    trim,
    when,
)


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def null_unless_matches(text: Column | str, pattern: str) -> Column:
    """Return the text if it fully matches the pattern, otherwise null."""
    column = col(text) if isinstance(text, str) else text
    return when(column.rlike(rf"\A(?:{pattern})\z"), column)


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text, collapse whitespace and trim. Return null if the result is empty."""
    return null_if_empty(trim(regexp_replace(lower(text), r"[ \t\r\n]+", " ")))


def fingerprint(*col_names: str) -> Column:
    """Compute a 64-bit hash of the given columns. `xxhash64` skips nulls, so null indicators are hashed as well."""
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in col_names)
    return expr(f"xxhash64({hash_args})")


def digest(*col_names: str) -> Column:
    """Compute a 128-bit hex hash of the given columns. Use this where a collision would change the result."""
    return md5(to_json(struct(*col_names)))


def name_based_uuid(*col_names: str) -> Column:
    """Generate a deterministic version 3 UUID from the given columns, so retries produce the same value."""
    return regexp_replace(
        digest(*col_names), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
