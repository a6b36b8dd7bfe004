"""Tokenize batches of texts into words without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from feedmirror.llm.arrays import segment_sums


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in order: word `i` is `distinct[index[i]]`, and text `t` has `per_text[t]` words."""

    distinct: pa.Array
    index: np.ndarray
    per_text: np.ndarray

    def distinct_hashes(self) -> np.ndarray:
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    index = encoded.indices.to_numpy()
    is_word = index != encoded.dictionary.index("").as_py()
    return Words(
        encoded.dictionary,
        index[is_word],
        segment_sums(is_word, tokens.value_lengths().to_numpy()),
    )
