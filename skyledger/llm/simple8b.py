"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of a 64-bit word are a selector that specifies how many fixed-width codes are packed into the other
sixty. Each id is encoded as id + 1. Code 0 is an escape: the id is read from a separate array. This prevents a rare
large id from increasing the bit width of neighbouring codes.

Words never span blocks, and the offsets of each block's first word and first escape are stored. This allows random
access by block and vectorized packing across blocks.
"""

from dataclasses import dataclass

import numpy as np

from skyledger.llm.arrays import sizes_to_offsets

PAYLOAD_BITS = 60
# Codes per word and bits per code, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BLOCK_IDS = 1024
# Codes are capped at the smallest bit width that escapes at most this fraction of the ids.
MAX_ESCAPE_SHARE = 1 / 32


@dataclass(frozen=True, eq=False)
class PackedIds:
    """``count`` encoded ids. Both offset arrays have one entry per block plus a final end offset."""

    count: int
    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray

    def unpack(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Return the ids at positions ``[start, end)``, decoding only the blocks that contain them."""
        end = self.count if end is None else end
        start_block = start // BLOCK_IDS
        end_block = -(-end // BLOCK_IDS)
        words = self.words[
            self.word_offsets[start_block] : self.word_offsets[end_block]
        ]
        selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
        code_offsets = sizes_to_offsets(COUNTS[selectors])
        codes = np.zeros(code_offsets[-1], np.uint32)
        for selector, count, width in _layouts():
            word_indices = np.flatnonzero(selectors == selector)
            payloads = words[word_indices]
            word_starts = code_offsets[word_indices]
            for slot in range(count if len(word_indices) else 0):
                codes[slot:][word_starts] = payloads >> (slot * width) & (2**width - 1)
        ids = codes - 1
        ids[codes == 0] = self.escapes[
            self.escape_offsets[start_block] : self.escape_offsets[end_block]
        ]
        return ids[start - start_block * BLOCK_IDS : end - start_block * BLOCK_IDS]


def pack(ids: np.ndarray) -> PackedIds:
    """Encode unsigned 32-bit ids, greedily packing as many as possible into each word."""
    is_escaped = ids >= _choose_escape_limit(ids)
    codes = (ids + 1) * ~is_escaped
    best_selectors = _choose_selectors(codes)
    block_starts = np.arange(0, len(ids) + BLOCK_IDS, BLOCK_IDS).clip(max=len(ids))
    word_starts = _find_word_starts(best_selectors, block_starts)
    selectors = best_selectors[word_starts]
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for selector, count, width in _layouts():
        word_indices = np.flatnonzero(selectors == selector)
        payloads, positions = words[word_indices], word_starts[word_indices]
        for slot in range(count if len(word_indices) else 0):
            payloads |= codes[slot:][positions].astype(np.uint64) << (slot * width)
        words[word_indices] = payloads
    escaped = np.flatnonzero(is_escaped)
    offsets = (
        np.searchsorted(positions, block_starts).astype(np.uint32)
        for positions in (word_starts, escaped)
    )
    return PackedIds(len(ids), words, ids[escaped], *offsets)


def _layouts() -> list[tuple[int, int, int]]:
    """Return ``(selector, count, width)`` for each word layout with a nonzero bit width."""
    return [
        (selector, int(COUNTS[selector]), int(WIDTHS[selector]))
        for selector in np.flatnonzero(WIDTHS).tolist()
    ]


def _choose_escape_limit(ids: np.ndarray) -> int:
    limits = (2**width - 1 for _, _, width in _layouts() if width < 32)
    return next(
        (
            limit
            for limit in limits
            if np.count_nonzero(ids >= limit) <= MAX_ESCAPE_SHARE * len(ids)
        ),
        2**32 - 1,
    )


def _choose_selectors(codes: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most codes without crossing a block boundary."""
    num_blocks = -(-len(codes) // BLOCK_IDS)
    bit_lengths = np.full(num_blocks * BLOCK_IDS, 64, np.uint8)
    bit_lengths[: len(codes)] = np.frexp(codes.astype(np.float32))[1]
    window_max = bit_lengths.reshape(num_blocks, BLOCK_IDS)
    window_size = 1
    selectors = np.full(window_max.shape, len(COUNTS) - 1, np.uint8)
    for count, width in zip(COUNTS[-2::-1].tolist(), WIDTHS[-2::-1].tolist()):
        step = count - window_size
        window_max = np.maximum(window_max[:, :-step], window_max[:, step:])
        window_size = count
        selectors[:, : window_max.shape[1]] -= window_max <= width
    return selectors.ravel()[: len(codes)]


def _find_word_starts(selectors: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
    """Return the position of each word's first code, advancing all blocks by one word per iteration."""
    is_word_start = np.zeros(len(selectors), bool)
    positions = block_starts[:-1]
    block_ends = block_starts[1:]
    while len(positions):
        is_word_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        positions, block_ends = (
            positions[positions < block_ends],
            block_ends[positions < block_ends],
        )
    return np.flatnonzero(is_word_start)
