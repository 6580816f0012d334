"""Word tokenization and shingling, as column expressions and as vectorized 64-bit hashing of text batches."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    lit,
    lower,
    regexp_count,
    split,
)

from skyledger.llm.arrays import (
    flatten_bytes,
    sizes_to_offsets,
    ranges,
    unique_per_row,
    splitmix64,
)

SHINGLE_WORDS = 5

# Words are delimited by ASCII whitespace.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# Byte translation tables that map every word delimiter to a space.
PRESERVE_CASE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_CASE = PRESERVE_CASE.lower()
WITHOUT_PUNCTUATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)

HASH_MULTIPLIER = 0x9E3779B97F4A7C15
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
LONG_WORD_BYTES = 48


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def lower_case_words(text: Column) -> Column:
    """Split text into lowercase words, returning an empty array for null."""
    return array_remove(split(lower(coalesce(text, lit(""))), SPACE), "")


class Words:
    """A batch of texts tokenized into words.

    ``data`` holds the concatenated bytes of all texts, and ``bounds`` holds the text boundaries. ``starts`` and
    ``ends`` are each word's byte offsets in ``data``. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes = PRESERVE_CASE):
        self.data, self.bounds = flatten_bytes(texts)
        self._spelled = self.data.tobytes().translate(translation_table) + b" " * 8
        in_word = np.frombuffer(self._spelled, np.uint8, len(self.data) + 1) != 32
        continues_word = np.zeros(len(in_word), bool)
        continues_word[1:] = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word)
        self.ends = np.flatnonzero(in_word[:-1] & ~continues_word[1:]) + 1
        self.lengths = self.ends - self.starts
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)

    @classmethod
    def normalized(cls, texts: pa.Array) -> "Words":
        """Apply Unicode lowercasing, then tokenize on ASCII punctuation and whitespace."""
        return cls(pc.utf8_lower(texts), WITHOUT_PUNCTUATION)

    @cached_property
    def heads(self) -> np.ndarray:
        """The first eight bytes of each word, as a little-endian integer."""
        return self._eight_bytes(self.starts, self.lengths)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed over all its bytes."""
        hashes = splitmix64(self.heads + self.lengths.view(np.uint64) * HASH_MULTIPLIER)
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, LONG_WORD_BYTES, 8):
            remaining = self.lengths[pending] - offset
            hashes[pending] = splitmix64(
                hashes[pending]
                + self._eight_bytes(self.starts[pending] + offset, remaining)
            )
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self._spelled[self.starts[index] : self.ends[index]]
            )
        return hashes

    def tails(self) -> np.ndarray:
        """Pack up to two delimiter bytes after each word into an integer, stopping at the next word or end of text."""
        limits = np.append(self.starts[1:], 0)[: len(self.starts)]
        limits[self.offsets[1:][self.counts > 0] - 1] = self.bounds[1:][self.counts > 0]
        first, second = (
            self.data.take(pos, mode="clip") * (pos < limits)
            for pos in (self.ends, self.ends + 1)
        )
        return first.astype(np.uint64) << 8 | second

    def stutters(self) -> np.ndarray:
        """Return a boolean mask of words that repeat the previous word in the same text."""
        is_repeat = np.concatenate(
            [[False], self.hashes[1:] == self.hashes[:-1], [False]]
        )
        is_repeat[self.offsets] = False
        return is_repeat[: len(self.starts)]

    def shingles(self, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles in text order, and the per-text offsets.

        A text with fewer than ``width`` words yields a single shingle. A text with no words yields none.
        """
        padded_offsets = sizes_to_offsets(np.maximum(self.counts, width))
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[ranges(padded_offsets[:-1], self.counts)] = self.hashes
        sizes = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        return sequence_hashes(padded, width)[
            ranges(padded_offsets[:-1], sizes)
        ], sizes_to_offsets(sizes)

    def shingle_sets(self, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct ``shingles`` in ascending order, and the per-text offsets."""
        return unique_per_row(*self.shingles(width))

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(
            len(self.data) + 1, "<u8", self._spelled, strides=(1,)
        )
        return strided_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def sequence_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` values."""
    return (
        splitmix64(_polynomial_hash(hashes, width))
        if len(hashes) >= width
        else hashes[:0]
    )


def _polynomial_hash(hashes: np.ndarray, width: int) -> np.ndarray:
    if width == 1:
        return hashes
    if width % 2:
        return (
            _polynomial_hash(hashes, width - 1)[:-1] * HASH_MULTIPLIER
            + hashes[width - 1 :]
        )
    half_width = width // 2
    half_hashes = _polynomial_hash(hashes, half_width)
    return (
        half_hashes[:-half_width] * pow(HASH_MULTIPLIER, half_width, 2**64)
        + half_hashes[half_width:]
    )
