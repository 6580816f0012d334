"""Remove repeated passages using a sparse suffix array.

A *window* is ``min_words`` consecutive words. Its *anchor* is its minimiser: the position whose next ``seed_words``
words (the *seed*) have the lowest hash. This depends only on the window's content, so identical windows have their
anchor at the same offset, and adjacent windows usually share one. Only suffixes that start at anchors are indexed.

Suffixes with a unique seed are dropped. The rest are sorted, adjacent suffixes are compared, and matches are extended
to the right and left of the anchor until they span whole windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, struct

from skyledger.llm.arrays import (
    to_binary_column,
    iter_row_chunks,
    column_to_matrix,
    flatten_lists,
    to_list_column,
    matrix_to_column,
    sizes_to_offsets,
    offsets_to_row_indices,
    ranges,
    row_sums,
    find_run_starts,
)
from skyledger.llm.corpus import join_hot, deduplicate_by_doc_id
from skyledger.llm.tasks import Columns, map_batches, map_texts, to_struct_column
from skyledger.llm.words import Words, sequence_hashes
from skyledger.session import materialize

# Positions are word offsets within a document. An anchor covers ``windows`` consecutive windows, starting at ``first``.
ANCHORS_SCHEMA = "doc_id long, anchors array<struct<seed: long, position: long, first: long, windows: long>>"
# Runs of windows that also occur elsewhere (``repeated`` is 1) and earlier (``later`` is 1). A -1 retracts a 1.
MATCHES_SCHEMA = "doc_id long, first long, windows long, repeated long, later long"
RESULT_SCHEMA = """doc_id long, n_words long, repeated_words long, removed_words long,
    removed array<struct<start: long, end: long>>, text string"""


@dataclass(frozen=True)
class PassageSettings:
    """Settings for finding repeated passages of at least ``min_words`` words. The others affect only performance.

    Longer seeds produce more anchors but fewer repeated ones. A seed with more than ``max_sorted`` suffixes is too
    skewed to sort in one task; its suffixes are expanded into windows first and matched across tasks.
    """

    min_words: int = 50
    seed_words: int = 16
    max_sorted: int = 512

    def __post_init__(self):
        if not 0 < self.seed_words < self.min_words:
            raise ValueError("seed_words must be above 0 and below min_words")

    @property
    def slack(self) -> int:
        """The maximum offset of an anchor within its window."""
        return self.min_words - self.seed_words


def remove_repeated_passages(
    docs: DataFrame, passages: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove all but the first occurrence of each repeated passage, ordered by ``doc_id`` and then by position.

    Returns one row per document: ``doc_id``, ``n_words``, ``repeated_words`` (words in a passage that occurs more than
    once, even within one document), ``removed_words``, ``removed`` (zero-based, end-exclusive word ranges) and the
    remaining ``text``. Words are split on ASCII whitespace and compared by hash, without normalisation. A text with
    nothing to remove, including a null or empty one, is returned unchanged; long texts are scanned in full. Ids are
    handled as in ``deduplicate_by_doc_id``; other columns are ignored.
    """
    docs = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    anchors = materialize(
        map_texts(docs, partial(_compute_anchors, passages), ANCHORS_SCHEMA)
    ).select("doc_id", inline("anchors"))
    seeds = anchors.groupBy("seed").count().filter("count > 1")
    seeds = seeds.select("seed", (col("count") > passages.max_sorted).alias("crowded"))
    repeated_anchors = materialize(join_hot(anchors, seeds, "seed", "doc_id"))
    matches = _match_by_suffix_sort(
        docs, repeated_anchors.filter("NOT crowded"), passages
    ).unionByName(
        _match_skewed_seeds(docs, repeated_anchors.filter("crowded"), passages)
    )
    match_struct = struct("first", "windows", "repeated", "later")
    matches = matches.groupBy("doc_id").agg(collect_list(match_struct).alias("marks"))
    return map_texts(
        docs.join(matches, "doc_id", "left"),
        partial(_remove_matched_passages, passages),
        RESULT_SCHEMA,
    )


def _match_by_suffix_sort(
    docs: DataFrame, anchors: DataFrame, passages: PassageSettings
) -> DataFrame:
    schema = "seed long, doc_id long, position long, first long, windows long, ahead binary, behind binary"
    suffixes = map_texts(
        _with_anchors(docs, anchors), partial(_extract_suffixes, passages), schema
    )
    partitioned = suffixes.repartition("seed").sortWithinPartitions("seed")
    return map_batches(
        partitioned,
        lambda batches: map(
            partial(_find_duplicate_windows, passages), _rebatch_by_seed(batches)
        ),
        MATCHES_SCHEMA,
    )


def _match_skewed_seeds(
    docs: DataFrame, anchors: DataFrame, passages: PassageSettings
) -> DataFrame:
    """Flag every window as a duplicate, then retract the flag for each first occurrence.

    This avoids collecting all occurrences of a window in one task.
    """
    schema = "window long, doc_id long, first long, copies long"
    windows = map_texts(
        _with_anchors(docs, anchors),
        partial(_extract_distinct_windows, passages),
        schema,
    )
    first_occurrences = windows.groupBy("window").agg(
        F.min(struct("doc_id", "first")).alias("at"), F.sum("copies").alias("n")
    )
    return anchors.selectExpr(
        "doc_id", "first", "windows", "1L AS repeated", "1L AS later"
    ).union(
        first_occurrences.selectExpr(
            "at.doc_id", "at.first", "1L", "IF(n = 1, -1L, 0L)", "-1L"
        )
    )


def _with_anchors(docs: DataFrame, anchors: DataFrame) -> DataFrame:
    anchor_list = collect_list(struct("seed", "position", "first", "windows")).alias(
        "anchors"
    )
    return docs.join(anchors.groupBy("doc_id").agg(anchor_list), "doc_id")


def _compute_anchors(passages: PassageSettings, batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"])
    seeds = sequence_hashes(words.hashes, passages.seed_words)
    window_counts = np.maximum(words.counts - passages.min_words + 1, 0)
    window_starts = ranges(words.offsets[:-1], window_counts)
    offsets = sizes_to_offsets(window_counts)
    minimisers = _find_minimisers(seeds, passages.slack + 1)[window_starts]
    run_starts = find_run_starts(minimisers, offsets)
    offsets = np.searchsorted(run_starts, offsets)
    doc_starts = words.offsets[offsets_to_row_indices(offsets)]
    anchors = {
        "seed": seeds[minimisers[run_starts]].view(np.int64),
        "position": minimisers[run_starts] - doc_starts,
        "first": window_starts[run_starts] - doc_starts,
        "windows": np.diff(run_starts, append=len(window_starts)),
    }
    return {
        "doc_id": batch["doc_id"],
        "anchors": to_list_column(to_struct_column(anchors), offsets),
    }


def _find_minimisers(hashes: np.ndarray, span: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``span`` hashes, by their upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < span:
        step = min(width, span - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima & 0xFFFFFFFF).astype(np.int64)


def _flatten_anchors(
    batch: pa.RecordBatch, words: Words
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the batch's anchors as flat columns, and the start offset in ``words`` of each anchor's document."""
    anchors, offsets = flatten_lists(batch["anchors"])
    rows = offsets_to_row_indices(offsets)
    columns = {
        "seed": anchors.field("seed").to_numpy(),
        "doc_id": batch["doc_id"].to_numpy()[rows],
    }
    columns |= {
        name: anchors.field(name).to_numpy()
        for name in ("position", "first", "windows")
    }
    return columns, words.offsets[rows]


def _extract_suffixes(passages: PassageSettings, batch: pa.RecordBatch) -> Columns:
    """Return each anchor with its suffix and reversed left context, truncated to the words a window can cover."""
    words = Words(batch["text"])
    anchors, doc_starts = _flatten_anchors(batch, words)
    doc_lengths = (
        words.offsets[np.searchsorted(words.offsets, doc_starts, "right")] - doc_starts
    )
    symbols = np.maximum(words.hashes >> 32, 1).astype(np.uint32)

    def extract_context(relative_offsets: np.ndarray) -> pa.Array:
        positions = anchors["position"][:, None] + relative_offsets
        in_bounds = (positions >= 0) & (positions < doc_lengths[:, None])
        return matrix_to_column(
            symbols.take(positions + doc_starts[:, None], mode="clip") * in_bounds
        )

    right_context = extract_context(np.arange(passages.min_words))
    left_context = extract_context(-1 - np.arange(passages.slack))
    return anchors | {"ahead": right_context, "behind": left_context}


def _extract_distinct_windows(
    passages: PassageSettings, batch: pa.RecordBatch
) -> Columns:
    """Return the distinct windows covered by the anchors, each with its first occurrence and count in the batch."""
    words = Words(batch["text"])
    anchors, doc_starts = _flatten_anchors(batch, words)
    order = np.lexsort((anchors["first"], anchors["doc_id"]))
    anchor_indices = np.repeat(order, anchors["windows"][order])
    window_starts = ranges(anchors["first"][order], anchors["windows"][order])
    hashes = sequence_hashes(words.hashes, passages.min_words)[
        doc_starts[anchor_indices] + window_starts
    ].view(np.int64)
    unique_hashes, first_indices, counts = np.unique(
        hashes, return_index=True, return_counts=True
    )
    doc_ids = anchors["doc_id"][anchor_indices[first_indices]]
    return {
        "window": unique_hashes,
        "doc_id": doc_ids,
        "first": window_starts[first_indices],
        "copies": counts,
    }


def _rebatch_by_seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by seed so that no seed is split across batches."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        seed_starts = find_run_starts(rows["seed"].to_numpy(), np.zeros(1, np.int64))
        for chunk in iter_row_chunks(seed_starts, 4096):
            yield rows[seed_starts[chunk.start] : seed_starts[chunk.stop]]
        carryover = [rows[seed_starts[-1] :]]
    yield from carryover


def _find_duplicate_windows(
    passages: PassageSettings, suffixes: pa.RecordBatch
) -> Columns:
    """Find windows that occur more than once. The batch must contain every suffix for each of its seeds.

    Two suffixes share the window that starts ``left_len`` words before their anchors if they match on the rest of the
    window to the right (a contiguous run of the suffix array) and on ``left_len`` words to the left.
    """
    suffixes = suffixes.sort_by([("doc_id", "ascending"), ("position", "ascending")])
    position, first, windows = (
        suffixes[name].to_numpy() for name in ("position", "first", "windows")
    )
    right_rank, right_lcp = _compute_ranks_and_lcp(
        column_to_matrix(suffixes["ahead"], np.uint32, passages.min_words)
    )
    left_rank, left_lcp = _compute_ranks_and_lcp(
        column_to_matrix(suffixes["behind"], np.uint32, passages.slack)
    )

    # State per suffix and window, in text order: 0 = unique, 1 = first of several occurrences, 2 = later duplicate.
    state = np.zeros((len(suffixes), passages.slack + 1), np.int64)
    for left_len in range(passages.slack + 1):
        active_rows = np.flatnonzero(
            (position - left_len >= first) & (position - left_len < first + windows)
        )
        right_run = np.cumsum(right_lcp < passages.min_words - left_len)[
            right_rank[active_rows]
        ]
        left_run = np.cumsum(left_lcp < left_len)[left_rank[active_rows]]
        _, first_indices, counts = np.unique(
            right_run << 32 | left_run, return_index=True, return_counts=True
        )
        state[active_rows, passages.slack - left_len] = 2
        state[active_rows[first_indices], passages.slack - left_len] = counts > 1

    run_starts = find_run_starts(state.ravel(), np.arange(len(state)) * state.shape[1])
    is_repeated = state.ravel()[run_starts] > 0
    rows, columns = np.divmod(run_starts[is_repeated], state.shape[1])
    return {
        "doc_id": suffixes["doc_id"].take(rows),
        "first": position[rows] - passages.slack + columns,
        "windows": np.diff(run_starts, append=state.size)[is_repeated],
        "repeated": np.ones(len(rows), np.int64),
        "later": state[rows, columns] - 1,
    }


def _compute_ranks_and_lcp(contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sort rank and, per rank, the longest common prefix (LCP) length with the previous row."""
    order = np.argsort(
        np.ascontiguousarray(contexts).view(f"S{contexts[0].nbytes}").ravel()
    )
    sorted_contexts = contexts[order]
    lcp = np.logical_and.accumulate(
        sorted_contexts[1:] == sorted_contexts[:-1], axis=1
    ).sum(axis=1)
    return np.argsort(order), np.concatenate([[0], lcp])


def _remove_matched_passages(
    passages: PassageSettings, batch: pa.RecordBatch
) -> Columns:
    words = Words(batch["text"])
    matches, offsets = flatten_lists(batch["marks"])
    match_starts = (
        matches.field("first").to_numpy()
        + words.offsets[offsets_to_row_indices(offsets)]
    )
    boundaries = np.concatenate(
        [match_starts, match_starts + matches.field("windows").to_numpy()]
    )

    def build_word_mask(field_name: str) -> np.ndarray:
        weights = matches.field(field_name).to_numpy()
        is_window_start = (
            np.bincount(
                boundaries, np.concatenate([weights, -weights]), len(words.starts)
            ).cumsum()
            > 0
        )
        prefix_sums = np.concatenate(
            [np.zeros(passages.min_words, np.int64), is_window_start.cumsum()]
        )
        return prefix_sums[passages.min_words :] > prefix_sums[: -passages.min_words]

    is_removed = build_word_mask("later")
    run_starts = find_run_starts(is_removed, words.offsets)
    starts = run_starts[is_removed[run_starts]]
    ends = np.append(run_starts, len(is_removed))[1:][is_removed[run_starts]]
    offsets = np.searchsorted(starts, words.offsets)
    rows = offsets_to_row_indices(offsets)
    spans = to_struct_column(
        {"start": starts - words.offsets[rows], "end": ends - words.offsets[rows]}
    )

    # Remove each passage along with its trailing whitespace.
    byte_starts = words.starts[starts]
    byte_lengths = (
        np.minimum(
            np.append(words.starts, len(words.data))[ends], words.bounds[rows + 1]
        )
        - byte_starts
    )
    remaining = np.delete(words.data, ranges(byte_starts, byte_lengths))
    text = to_binary_column(
        remaining, words.bounds - sizes_to_offsets(byte_lengths)[offsets]
    ).cast(pa.string())
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "repeated_words": row_sums(build_word_mask("repeated"), words.offsets),
        "removed_words": row_sums(is_removed, words.offsets),
        "removed": to_list_column(spans, offsets),
        "text": pc.if_else(batch["text"].is_valid(), text, None),
    }
