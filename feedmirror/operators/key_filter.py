"""A Bloom filter stored as a table, so its size is not limited by the memory of a single machine.

Each key sets a few bits within one 64-bit word. The filter is built with a bitwise OR aggregation and probed with
an equi-join on the word index. At four keys per word, the false positive rate is about 1 in 250.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, lit, pmod

from feedmirror.functions.text import fingerprint
from feedmirror.session import get_broadcast_threshold

KEYS_PER_WORD = 4

_BITS_SET_PER_KEY = 6
_MAX_KEYS_PER_WORD = 32
# 8 bytes for the word plus 8 for its index.
_BYTES_PER_WORD = 16


def get_broadcast_filter_size(df: DataFrame) -> int | None:
    """Return the word count of a broadcastable filter for `df`, or None if it would be too saturated to help."""
    n_keys = df.count()
    n_words = min(
        n_keys // KEYS_PER_WORD + 1,
        get_broadcast_threshold(df.sparkSession) // _BYTES_PER_WORD,
    )
    return n_words if n_keys < n_words * _MAX_KEYS_PER_WORD else None


def build_key_filter(
    df: DataFrame, keys: Sequence[str], n_words: int | None = None
) -> DataFrame:
    """Build a Bloom filter over the keys of `df`, with columns `word`, `bits` and the constant `n_words`."""
    n_words = n_words or df.count() // KEYS_PER_WORD + 1
    words = _locate(df, keys, n_words).groupBy("word").agg(bit_or("mask").alias("bits"))
    return words.withColumn("n_words", lit(n_words).cast("long"))


def probe_key_filter(
    df: DataFrame, keys: Sequence[str], key_filter: DataFrame
) -> DataFrame:
    """Add the membership flag `maybe_known`, which may have false positives but no false negatives."""
    first_row = key_filter.select("n_words").first()
    probes = _locate(df, keys, first_row.n_words if first_row else 1)
    maybe_known = expr("coalesce(bits, 0) & mask = mask").alias("maybe_known")
    return probes.join(key_filter, "word", "left").select(*df.columns, maybe_known)


def _locate(df: DataFrame, keys: Sequence[str], n_words: int) -> DataFrame:
    hashed = df.withColumn("key_hash", fingerprint(*keys))
    return hashed.withColumns(
        {"word": pmod("key_hash", lit(n_words)), "mask": _mask("key_hash")}
    )


def _mask(hash_col: str) -> Column:
    positions = (
        f"int(shiftright(xxhash64({hash_col}), {6 * n}) & 63)"
        for n in range(_BITS_SET_PER_KEY)
    )
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))
