"""Tokenize blocks of texts, caching token ids so that each distinct word is encoded only once."""

from __future__ import annotations

import json
import os
import re
import string
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from feedmirror.llm.arrays import sizes_to_offsets, concat_ranges, segment_sums
from feedmirror.llm.words import Words, split_words

_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 5_000
_WORDS_PER_LINE = 200
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# Pre-tokenizer step of word-level BPE vocabularies. It keeps only the pattern's matches, which contain no whitespace.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Pre-tokenizers that drop all whitespace, and normalizers that never use context across whitespace.
_WHITESPACE_PRE_TOKENIZERS = (
    _WORD_SPLIT,
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
)
_LOCAL_NORMALISERS = (
    *({"type": name} for name in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


class Encoder:
    """Produces the same token ids as a `tokenizers` tokenizer, without adding special tokens.

    If the tokenizer encodes each word independently, token ids are cached per word, up to a fixed number of
    words. Otherwise, whole texts are passed to the tokenizer.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        parsed = json.loads(definition)
        self.works_by_word = _is_word_independent(parsed)
        self._word_ends = _word_ends(parsed)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return their concatenated token ids and the token count per text."""
        if not self.works_by_word:
            return self._encode_each(texts)
        words = split_words(texts)
        if self._word_ends is None:
            return self._ids_of(words)
        ids, tokens_per_word = self._ids_of(
            _split_letters_and_punctuation(words.distinct)
        )
        starts = sizes_to_offsets(tokens_per_word)[words.index]
        sizes = tokens_per_word[words.index]
        return ids[concat_ranges(starts, sizes)], segment_sums(sizes, words.per_text)

    def _ids_of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        starts, sizes = self._look_up(words.distinct, words.distinct_hashes()).take(
            words.index, axis=1
        )
        return self._ids[concat_ranges(starts, sizes)], segment_sums(
            sizes, words.per_text
        )

    def _look_up(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Encode and cache any new words, then return the start and size of each word's span in `_ids`."""
        if (
            len(self._hashes) > _REMEMBERED_WORDS
            or len(self._ids) > 8 * _REMEMBERED_WORDS
        ):
            self._forget()
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        is_new = np.append(self._hashes, np.uint64(0))[positions] != hashes[order]
        ids, sizes = self._encode_words(words.take(order[is_new]))
        self._hashes = np.insert(self._hashes, positions[is_new], hashes[order[is_new]])
        self._starts = np.insert(
            self._starts,
            positions[is_new],
            len(self._ids) + sizes_to_offsets(sizes)[:-1],
        )
        self._sizes = np.insert(self._sizes, positions[is_new], sizes)
        self._ids = np.concatenate([self._ids, ids])

        positions += np.cumsum(is_new) - is_new
        spans = np.empty((2, len(words)), np.int32)
        spans[:, order] = self._starts[positions], self._sizes[positions]
        return spans

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, batching alphabetic ones into lines to amortize the tokenizer's per-text overhead."""
        if self._word_ends is None:
            return self._encode_each(words)
        is_batched = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        alpha_words = words.filter(is_batched)
        offsets = np.append(
            np.arange(0, len(alpha_words), _WORDS_PER_LINE), len(alpha_words)
        )
        ids, tokens_per_line = self._encode_each(
            pc.binary_join(pa.ListArray.from_arrays(offsets, alpha_words), " ")
        )

        # Normalization can split a word. Its line then has too many end-of-word tokens and is re-encoded word by word.
        is_valid_line = segment_sums(self._word_ends[ids], tokens_per_line) == np.diff(
            offsets
        )
        is_batched[np.flatnonzero(is_batched)] = np.repeat(
            is_valid_line, np.diff(offsets)
        )
        batched_ids = ids[np.repeat(is_valid_line, tokens_per_line)]
        sizes = np.empty(len(words), np.int64)
        sizes[is_batched] = np.diff(
            np.flatnonzero(self._word_ends[batched_ids]), prepend=-1
        )
        fallback_ids, sizes[~is_batched] = self._encode_each(words.filter(~is_batched))

        ids = np.empty(sizes.sum(), np.uint32)
        is_batched_token = np.repeat(is_batched, sizes)
        ids[is_batched_token], ids[~is_batched_token] = batched_ids, fallback_ids
        return ids, sizes

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = (
                texts[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        ids = pa.concat_arrays(chunks)
        return ids.flatten().to_numpy(), pc.list_value_length(ids).to_numpy().astype(
            np.int64
        )

    def _forget(self) -> None:
        self._hashes, self._ids = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self._starts, self._sizes = np.empty((2, 0), np.int32)


@cache
def worker_encoder(definition: str) -> Encoder:
    """Return a per-process encoder, so that a reused Python worker keeps its word cache across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _split_letters_and_punctuation(words: pa.Array) -> Words:
    """Split words into lowercase letters and trailing punctuation, so `The`, `the` and `the,` share a cache entry.

    A word of any other form is left unchanged and paired with an empty string.
    """
    words = words.cast(pa.string())
    letters = pc.ascii_rtrim(words, string.punctuation)
    # A final non-ASCII letter may normalize to a trailing accent, which would be grouped with the punctuation.
    is_splittable = pc.and_(
        pc.utf8_is_alpha(letters),
        pc.ascii_is_alpha(pc.utf8_slice_codeunits(letters, -1)),
    )
    prefix_sizes = pc.binary_length(
        pc.if_else(is_splittable, letters, words)
    ).to_numpy()
    sizes = np.column_stack(
        [prefix_sizes, pc.binary_length(words).to_numpy() - prefix_sizes]
    ).ravel()
    *_, data = pc.if_else(is_splittable, pc.ascii_lower(words), words).buffers()
    parts = pa.StringArray.from_buffers(
        len(sizes), pa.py_buffer(sizes_to_offsets(sizes).astype(np.int32)), data
    )
    encoded = parts.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), np.full(len(words), 2))


def _word_ends(definition: dict) -> np.ndarray | None:
    """Return an end-of-word mask by token id, or None unless the tokenizer marks every word end and ignores case.

    The tokenizer must also split letters from trailing punctuation and have no added token that could match in them.
    """
    (normalizers, pre_tokenizers), model = (
        _get_preprocessing_steps(definition),
        definition["model"],
    )
    if not (
        _is_word_independent(definition)
        and (suffix := model.get("end_of_word_suffix"))
        and not model.get("continuing_subword_prefix")
        and pre_tokenizers[:-1] == [_WORD_SPLIT]
        and {"type": "Lowercase"} in normalizers
        and all(byte + suffix in model["vocab"] for byte in ByteLevel.alphabet())
        and all(
            re.match(r"[<\[].*[A-Za-z]", token["content"])
            for token in definition["added_tokens"]
        )
    ):
        return None
    word_end_ids = [
        token_id for token, token_id in model["vocab"].items() if token.endswith(suffix)
    ]
    return np.isin(np.arange(max(model["vocab"].values()) + 1), word_end_ids)


def _get_preprocessing_steps(definition: dict) -> tuple[list[dict], list[dict]]:
    """Return the normalizer steps and the pre-tokenizer steps."""

    def get_steps(key: str, sequence_key: str) -> list[dict]:
        return (
            definition[key].get(sequence_key, [definition[key]])
            if definition.get(key)
            else []
        )

    return get_steps("normalizer", "normalizers"), get_steps(
        "pre_tokenizer", "pretokenizers"
    )


def _is_word_independent(definition: dict) -> bool:
    normalizers, pre_tokenizers = _get_preprocessing_steps(definition)
    return (
        any(step in _WHITESPACE_PRE_TOKENIZERS for step in pre_tokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(step in _LOCAL_NORMALISERS for step in normalizers)
        and all(
            token["content"].split() == [token["content"]]
            for token in definition["added_tokens"]
        )
    )
