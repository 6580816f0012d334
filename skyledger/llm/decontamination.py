"""Benchmark contamination detection using size-partitioned MinHash containment search.

MinHash finds sets with high Jaccard similarity, but a short item has very low similarity to a long document even when
it appears verbatim. Following LSH Ensemble (Zhu, Nargesian, Pu and Miller, 2016), items are therefore partitioned by
size. Each partition scans documents with overlapping windows sized for its items, which converts the containment
threshold into a Jaccard threshold, and tunes its LSH bands to that threshold. Every candidate is then verified against
the document's full shingle set.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    lit,
    octet_length,
    sort_array,
)

from skyledger.llm.arrays import (
    HashIndex,
    sizes_to_offsets,
    offsets_to_row_indices,
    ranges,
    row_sums,
    splitmix64,
)
from skyledger.llm.corpus import deduplicate_by_doc_id, with_start_offset
from skyledger.llm.tasks import Columns, map_texts
from skyledger.llm.words import HASH_MULTIPLIER, SHINGLE_WORDS, Words
from skyledger.operators.joins import broadcast_or_salted_join
from skyledger.session import materialize

# Use the widest bands that fit within the default hash budget. Only the smallest items need more hashes.
DEFAULT_NUM_HASHES = 128
MAX_HASHES = 320
# Multiplying by an odd number permutes the 32-bit hashes.
PERMUTATIONS = (
    splitmix64(np.arange(1, MAX_HASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
# Maximum shingles per item in the first size partition; the limit doubles for each subsequent partition.
BASE_SIZE_LIMIT = 16
# Minimum size counted per item when filling a block, since band storage does not shrink with text length.
MIN_ITEM_BYTES = 256


@dataclass(frozen=True)
class ContainmentSettings:
    """Containment search settings. A document matches if it contains at least ``percent`` of an item's distinct shingles.

    ``miss_rate`` is the worst-case false negative rate for a contiguous match. The benchmark is processed in blocks
    of ``block_bytes`` of text, plus at most one item, with one pass over the documents per block. This bounds the
    amount of data collected to the driver and broadcast.
    """

    percent: int = 75
    shingle_words: int = SHINGLE_WORDS
    miss_rate: float = 1e-4
    block_bytes: int = 8 * 2**20


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and exact ``containment`` for each match of a benchmark item (``item_id``, ``text``).

    Matching ignores case and ASCII punctuation. An item shorter than one shingle only matches documents consisting of
    exactly its words. Null and empty texts never match, duplicate items count once, and documents are not truncated.
    Document IDs are handled as in ``deduplicate_by_doc_id``; other columns are ignored.
    """
    docs = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .filter("text != ''")
        .distinct()
    )
    items = items.withColumn(
        "bytes", greatest(octet_length("text"), lit(MIN_ITEM_BYTES))
    )
    items = with_start_offset(items, "bytes", "item_id", "text")
    items = materialize(
        items.withColumn("block", expr(f"start DIV {settings.block_bytes}"))
    )
    block_matches = []
    for block in range((items.agg(F.max("block")).first()[0] or 0) + 1):
        table = items.filter(col("block") == block).select("item_id", "text").toArrow()
        index = ContainmentIndex(
            table["item_id"].combine_chunks(), table["text"].combine_chunks(), settings
        )
        search = partial(_search_batch, docs.sparkSession.sparkContext.broadcast(index))
        block_matches.append(
            map_texts(docs, search, "doc_id long, item_id long, containment double")
        )
    return reduce(DataFrame.union, block_matches)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, maximum ``containment`` (0 if no match) and ``item_ids`` for each document."""
    leaks = find_leaks(docs, benchmark, settings).groupBy("doc_id")
    leaks = leaks.agg(
        F.max("containment").alias("highest"),
        sort_array(collect_set("item_id")).alias("items"),
    )
    return (
        deduplicate_by_doc_id(docs.select("doc_id", "text"))
        .join(leaks, "doc_id", "left")
        .select(
            "doc_id",
            col("highest").isNotNull().alias("contaminated"),
            coalesce("highest", lit(0.0)).alias("containment"),
            coalesce("items", array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    contaminated_ids = materialize(
        find_leaks(docs, benchmark, settings).select("doc_id").distinct()
    )
    return broadcast_or_salted_join(
        docs, contaminated_ids, ["doc_id"], ["doc_id"], "left_anti"
    )


def choose_bands(jaccard: float, miss_rate: float) -> tuple[int, int]:
    """Return the band count and the most hashes per band that meet ``miss_rate`` at the given Jaccard similarity."""
    for band_width in (4, 3, 2, 1):
        num_bands = math.ceil(math.log(miss_rate) / math.log1p(-(jaccard**band_width)))
        if num_bands * band_width <= DEFAULT_NUM_HASHES:
            return num_bands, band_width
    return min(num_bands, MAX_HASHES), 1


class SizePartition:
    """LSH index for items spanning at most ``limit`` shingles, probed with windows of twice that length."""

    def __init__(
        self,
        members: np.ndarray,
        signatures: np.ndarray,
        min_size: int,
        limit: int,
        settings: ContainmentSettings,
    ):
        min_overlap = math.ceil(min_size * settings.percent / 100)
        self.bands, self.rows = choose_bands(
            min_overlap / (2 * limit + min_size - min_overlap), settings.miss_rate
        )
        self._members = members
        self._index = HashIndex(self._keys(signatures[:, members]))

    def candidates(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (window, item) index pairs that share a band. Each column of ``windows`` is a MinHash signature."""
        probes, entries = self._index.matches(self._keys(windows))
        return probes % windows.shape[1], self._members[entries % len(self._members)]

    def _keys(self, signatures: np.ndarray) -> np.ndarray:
        keys = np.arange(self.bands, dtype=np.uint64)[:, None]
        for row in range(self.rows):
            keys = (
                keys * HASH_MULTIPLIER
                + signatures[row : self.bands * self.rows : self.rows]
            )
        return keys.ravel()


class ContainmentIndex:
    """Containment search index over one block of benchmark items."""

    def __init__(
        self, item_ids: pa.Array, texts: pa.Array, settings: ContainmentSettings
    ):
        words = Words.normalized(texts)
        self._rule, self._item_ids = settings, item_ids
        self._shingles, self._offsets = words.shingle_sets(settings.shingle_words)
        self._sizes = np.diff(self._offsets)
        non_empty = np.flatnonzero(self._sizes)
        signatures = np.zeros((MAX_HASHES, len(texts)), np.uint32)
        for signature, permutation in zip(signatures, PERMUTATIONS):
            signature[non_empty] = np.minimum.reduceat(
                _to_uint32(self._shingles) * permutation, self._offsets[non_empty]
            )
        spans = np.maximum(
            words.counts[non_empty] - settings.shingle_words + 1, BASE_SIZE_LIMIT
        )
        levels = np.ceil(np.log2(spans / BASE_SIZE_LIMIT)).astype(int)
        self._partitions = {}
        for level in np.unique(levels).tolist():
            members = non_empty[levels == level]
            limit = BASE_SIZE_LIMIT << level
            self._partitions[level] = SizePartition(
                members, signatures, self._sizes[members].min(), limit, settings
            )

    def search(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return the text's row index, the item ID and the containment score for each match."""
        shingles, offsets = Words.normalized(texts).shingles(self._rule.shingle_words)
        rows, items = self._candidates(shingles, offsets)
        overlap = np.zeros(len(rows), np.int64)
        sizes = self._sizes[items]
        for row, start, count in zip(
            *np.unique(rows, return_index=True, return_counts=True)
        ):
            row_slice = slice(start, start + count)
            doc_shingles = np.sort(shingles[offsets[row] : offsets[row + 1]])
            item_shingles = self._shingles[
                ranges(self._offsets[items[row_slice]], sizes[row_slice])
            ]
            is_in_doc = (
                doc_shingles.take(
                    np.searchsorted(doc_shingles, item_shingles), mode="clip"
                )
                == item_shingles
            )
            overlap[row_slice] = row_sums(is_in_doc, sizes_to_offsets(sizes[row_slice]))
        is_match = 100 * overlap >= self._rule.percent * sizes
        return (
            rows[is_match],
            self._item_ids.take(items[is_match]),
            (overlap / sizes)[is_match],
        )

    def _candidates(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return distinct (row, item) candidate pairs, sorted by row.

        Texts are split into chunks of the partition's size limit, and each window covers two adjacent chunks. MinHash
        signatures are mergeable, so every second window is reused as a chunk for the next partition.
        """
        pairs = [np.zeros((2, 0), np.int64)]
        if len(shingles) and self._partitions:
            num_hashes = max(
                partition.bands * partition.rows
                for partition in self._partitions.values()
            )
            chunks, offsets = _compute_chunk_signatures(shingles, offsets, num_hashes)
            for level in range(max(self._partitions) + 1):
                rows = offsets_to_row_indices(offsets)
                positions = np.arange(offsets[-1])
                windows = np.minimum(
                    chunks,
                    chunks.take(
                        np.minimum(positions + 1, offsets[rows + 1] - 1), axis=1
                    ),
                )
                if level in self._partitions:
                    window_indices, items = self._partitions[level].candidates(windows)
                    pairs.append(np.stack([rows[window_indices], items]))
                chunks = windows.compress((positions - offsets[rows]) % 2 == 0, axis=1)
                offsets = sizes_to_offsets((np.diff(offsets) + 1) // 2)
        return np.unique(np.concatenate(pairs, axis=1), axis=1)


def _to_uint32(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.uint32)


def _compute_chunk_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one MinHash signature column per chunk of ``BASE_SIZE_LIMIT`` shingles, and the chunk offsets per text."""
    chunk_offsets = sizes_to_offsets(-(-np.diff(offsets) // BASE_SIZE_LIMIT))
    rows = offsets_to_row_indices(chunk_offsets)
    starts = (
        offsets[rows] + (np.arange(len(rows)) - chunk_offsets[rows]) * BASE_SIZE_LIMIT
    )
    chunk_hashes = _to_uint32(shingles)[
        np.minimum(starts + np.arange(BASE_SIZE_LIMIT)[:, None], offsets[rows + 1] - 1)
    ]
    return (
        np.stack(
            [
                (chunk_hashes * permutation).min(axis=0)
                for permutation in PERMUTATIONS[:num_hashes]
            ]
        ),
        chunk_offsets,
    )


def _search_batch(index: Broadcast, batch: pa.RecordBatch) -> Columns:
    rows, item_ids, containment = index.value.search(batch["text"])
    return {
        "doc_id": batch["doc_id"].take(rows),
        "item_id": item_ids,
        "containment": containment,
    }
