"""Column-wise suffix array construction for large collections of short strings.

Implements the algorithm of Bauer, Cox and Rosone (2013), with the longest common prefix (LCP) updates of Cox,
Garofalo, Rosone and Sciortino, "Lightweight LCP construction for very large collections of strings" (2016). Round `j`
inserts the suffix of length `j` of every string. It sequentially reads the previous round's Burrows-Wheeler transform
(BWT) and LCP array from one file and writes the next. Suffixes are never compared directly.
"""

import uuid
from typing import NamedTuple

import numpy as np

from feedmirror.llm.tasks import SharedFiles

END_SYMBOL = 0
MAX_STRING_LENGTH = np.iinfo(np.uint8).max


class SuffixIndex(NamedTuple):
    """For each suffix in sorted order, `bwt` holds the preceding symbol and `lcp` the LCP length with the previous
    suffix. `rank[j, s]` is the sorted position of the suffix of length `j` of string `s`, or -1 if `s` is shorter.
    """

    bwt: np.ndarray
    lcp: np.ndarray
    rank: np.ndarray


def build_index(strings: np.ndarray, scratch: SharedFiles) -> SuffixIndex:
    """Build a suffix index over the rows of a byte matrix. Strings must be left-padded with `END_SYMBOL`."""
    count, width = strings.shape
    columns = np.full((width + 1, count), END_SYMBOL, np.uint8)
    columns[:width] = strings.T[::-1]
    filesystem, scratch_dir = scratch.locate()
    path_prefix = f"{scratch_dir}/{uuid.uuid4().hex}"

    def write_round(round_no: int, bwt: np.ndarray, lcp: np.ndarray) -> None:
        with filesystem.open_output_stream(
            f"{path_prefix}-{round_no}", compression=None
        ) as stream:
            stream.write(bwt)
            stream.write(lcp)

    def read_and_delete_round(round_no: int) -> np.ndarray:
        with filesystem.open_input_file(f"{path_prefix}-{round_no}") as stream:
            content = stream.read_buffer()
        filesystem.delete_file(f"{path_prefix}-{round_no}")
        return np.frombuffer(content, np.uint8).reshape(2, -1)

    string_ids = positions = np.arange(count)
    write_round(0, columns[0], np.zeros(count, np.uint8))
    for length in range(1, width + 1):
        bwt, lcp, positions, string_ids = _insert_column(
            *read_and_delete_round(length - 1), positions, string_ids, columns[length]
        )
        write_round(length, bwt, lcp)
    bwt, lcp = read_and_delete_round(width)
    return SuffixIndex(bwt, lcp, _compute_suffix_ranks(bwt, count, width))


def _insert_column(
    bwt: np.ndarray,
    lcp: np.ndarray,
    positions: np.ndarray,
    string_ids: np.ndarray,
    column: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Extend the most recently inserted suffixes by one symbol, given their ascending `positions` and `string_ids`."""
    symbols = bwt[positions]
    active_indices = np.argsort(symbols, kind="stable")[
        np.count_nonzero(symbols == END_SYMBOL) :
    ]
    positions = positions[active_indices]
    string_ids = string_ids[active_indices]
    symbols = symbols[active_indices]

    # LF mapping: suffixes with the same first symbol are ordered by the rest of the suffix.
    symbol_order = np.argsort(bwt, kind="stable")
    is_active = np.zeros(len(bwt), bool)
    is_active[positions] = True
    lf_ranks = np.flatnonzero(is_active.take(symbol_order))
    new_positions = lf_ranks + len(positions)

    # Likewise, the LCP of such neighbours is one plus the range minimum of `lcp` between their unextended suffixes.
    prev_pos = symbol_order.take(lf_ranks - 1, mode="clip")
    next_pos = symbol_order.take(lf_ranks + 1, mode="clip")
    prev_lcp = np.where(
        (prev_pos < positions) & (bwt[prev_pos] == symbols),
        _range_min_lcp(lcp, prev_pos, positions) + 1,
        0,
    )
    has_next = (
        (next_pos > positions) & (bwt[next_pos] == symbols) & ~is_active[next_pos]
    )
    next_lcp = _range_min_lcp(lcp, positions[has_next], next_pos[has_next]) + 1

    is_existing = np.ones(len(bwt) + len(positions), bool)
    is_existing[new_positions] = False
    new_bwt, new_lcp = np.empty((2, len(is_existing)), np.uint8)
    new_bwt[is_existing], new_lcp[is_existing] = bwt, lcp
    new_bwt[new_positions], new_lcp[new_positions] = column[string_ids], prev_lcp
    new_lcp[new_positions[has_next] + 1] = next_lcp
    return new_bwt, new_lcp, new_positions, string_ids


def _range_min_lcp(lcp: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the LCP lengths of the suffixes at `starts` and `ends`. Only valid where `starts < ends`."""
    # `reduceat` also reduces the gaps between ranges. Descending order eliminates almost all of those gaps.
    bounds = np.empty(2 * len(starts), np.int64)
    bounds[-2::-2], bounds[::-2] = starts, ends
    return np.minimum.reduceat(np.concatenate([lcp[1:], lcp[:1]]), bounds)[-2::-2]


def _compute_suffix_ranks(bwt: np.ndarray, count: int, width: int) -> np.ndarray:
    """Compute suffix ranks by traversing each string backwards through the LF mapping of the final BWT."""
    lf_mapping = np.full(len(bwt) + 1, -1, np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")[count:]] = np.arange(count, len(bwt))
    rank = np.empty((width + 1, count), np.int32)
    rank[0] = np.arange(count)
    for length in range(width):
        rank[length + 1] = lf_mapping[rank[length]]
    return rank
