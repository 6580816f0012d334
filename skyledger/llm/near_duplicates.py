"""Near-duplicate detection with HyperMinHash.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Locality-sensitive hashing (LSH) over bands of sketch registers assigns the representatives to buckets.
3. Every member of a bucket is compared with the bucket's centre. This connects a cluster of near-duplicates of any
   size with a linear number of comparisons.
4. A bucket that still spans several components may contain edges between them. Prefix filtering with exact overlap
   bounds leaves a few candidate pairs, so no edge within a bucket is lost and its pairs are never enumerated.

A pair must pass the collision-corrected Jaccard estimate before its texts are joined in for an exact comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    max_by,
    size,
    struct,
    when,
    xxhash64,
)

from skyledger.llm import hyperminhash
from skyledger.llm.arrays import (
    column_to_matrix,
    to_list_column,
    matrix_to_column,
    slice_batches,
)
from skyledger.llm.components import connected_components, merge_components
from skyledger.llm.corpus import join_hot, deduplicate_by_doc_id
from skyledger.llm.tasks import Columns, map_batches, map_texts
from skyledger.llm.words import LOWER_CASE, SHINGLE_WORDS, Words
from skyledger.operators.joins import broadcast_or_salted_join, salted_join
from skyledger.session import materialize

PAIR = "doc_id long, other long"
SKETCH = "doc_id long, size long, digest binary, registers binary"
# A pair is pruned without an exact comparison only if its estimate is this many standard errors below the threshold.
ESTIMATE_MARGIN = 5


@dataclass(frozen=True)
class SimilaritySettings:
    """Matching settings: two documents match if their shingle sets have a Jaccard similarity of at least ``percent``.

    ``miss_rate`` is the LSH false negative rate for a pair exactly at the threshold; it falls steeply above it.
    """

    percent: int = 75
    shingle_words: int = SHINGLE_WORDS
    miss_rate: float = 1e-5

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened shingle sets of the texts and their offsets."""
        return Words(texts, LOWER_CASE).shingle_sets(self.shingle_words)

    def band_keys(self, registers: np.ndarray) -> np.ndarray:
        """Return the LSH bucket keys for each sketch."""
        return hyperminhash.band_keys(
            registers, hyperminhash.max_band_width(self.percent / 100, self.miss_rate)
        )

    def is_plausible(self, *sketches_and_sizes: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that need an exact comparison. Takes the arguments of ``estimate_jaccard``."""
        estimate, buckets = hyperminhash.estimate_jaccard(*sketches_and_sizes)
        threshold = self.percent / 100
        return (
            estimate
            >= threshold
            - ESTIMATE_MARGIN * np.sqrt(threshold * (1 - threshold) / buckets)
            - 1 / buckets
        )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component)
    and ``kept``.

    Text is split on ASCII whitespace, A to Z are lowercased, and shingles are compared by 64-bit hash. A text shorter
    than one shingle uses all its words as a single shingle. A null, empty or blank text has no shingles and never
    matches. Texts are never truncated. Ids are handled as in ``deduplicate_by_doc_id``; other columns are ignored.
    """
    docs = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    sketches = materialize(map_texts(docs, partial(_sketch_batch, similarity), SKETCH))
    deduped = sketches.filter("size > 0").groupBy("digest")
    deduped = deduped.agg(
        F.min("doc_id").alias("doc_id"), first("registers").alias("registers")
    )
    representatives = map_batches(
        deduped,
        partial(_compute_band_keys, similarity),
        "doc_id long, digest binary, keys array<long>",
    )
    representatives = materialize(representatives)

    components = _find_components(docs, representatives, similarity)
    min_ids = components.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    assignments = representatives.join(
        join_hot(components, min_ids, "component", "doc_id"), "doc_id", "left"
    )
    assignments = assignments.select(
        "digest", coalesce("smallest", "doc_id").alias("smallest")
    )
    component_id = coalesce("smallest", "doc_id")
    return join_hot(
        sketches.drop("registers"), assignments, "digest", "doc_id", "left"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the documents that ``near_duplicate_groups`` marks as ``kept``, with all their columns."""
    docs = deduplicate_by_doc_id(docs)
    duplicate_ids = materialize(
        near_duplicate_groups(docs, similarity).filter("NOT kept").select("doc_id")
    )
    return broadcast_or_salted_join(
        docs, duplicate_ids, ["doc_id"], ["doc_id"], "left_anti"
    )


def _find_components(
    docs: DataFrame, representatives: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return ``doc_id`` and ``component`` for each representative that shares an LSH bucket with another."""
    bands = representatives.select("doc_id", explode("keys").alias("key"))
    collisions = join_hot(
        bands, bands.groupBy("key").count().filter("count > 1"), "key", "doc_id"
    )
    candidates = materialize(
        collisions.groupBy("doc_id").agg(
            collect_list("key").alias("keys"), F.sum("count").alias("ties")
        )
    )
    texts = materialize(
        broadcast_or_salted_join(
            docs, candidates.select("doc_id"), ["doc_id"], ["doc_id"], "left_semi"
        )
    )
    sketches = materialize(
        map_texts(texts, partial(_sketch_batch, similarity), SKETCH).drop("digest")
    )

    centre_pairs = _filter_candidate_pairs(
        _pairs_with_centres(candidates), sketches, similarity
    )
    initial_components = connected_components(
        _confirmed(centre_pairs, texts, similarity)
    )
    candidates = materialize(
        candidates.join(initial_components, "doc_id", "left").withColumn(
            "component", coalesce("component", "doc_id")
        )
    )

    unresolved = materialize(_filter_unresolved_buckets(candidates))
    cross_pairs = _find_cross_component_pairs(
        _explode_prefix_shingles(unresolved, texts, similarity), similarity
    )
    cross_edges = _confirmed(
        _filter_candidate_pairs(cross_pairs, sketches, similarity), texts, similarity
    )
    return merge_components(candidates.select("doc_id", "component"), cross_edges)


def _pairs_with_centres(candidates: DataFrame) -> DataFrame:
    """Pair each bucket member with the bucket's centre, the member with the most LSH collisions (``ties``).

    In a cluster of near-duplicates, the centre is the least edited document.
    """
    members = candidates.select("doc_id", "ties", explode("keys").alias("key"))
    centres = members.groupBy("key").agg(
        max_by("doc_id", struct("ties", "doc_id")).alias("other")
    )
    return (
        join_hot(members, centres, "key", "doc_id")
        .filter("doc_id != other")
        .select("doc_id", "other")
        .distinct()
    )


def _filter_unresolved_buckets(candidates: DataFrame) -> DataFrame:
    """Return the members of buckets that may still contain an edge between two components.

    Buckets of two are skipped because their only pair has already been checked.
    """
    members = candidates.select(
        "doc_id", "ties", "component", explode("keys").alias("key")
    )
    is_unresolved = (F.min("component") < F.max("component")) & (count("*") > 2)
    buckets = (
        members.groupBy("key")
        .agg(is_unresolved.alias("is_unsettled"))
        .filter("is_unsettled")
    )
    return (
        join_hot(members, buckets, "key", "doc_id")
        .select("doc_id", "ties", "component")
        .distinct()
    )


def _explode_prefix_shingles(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return one row per member and ``key`` that could be the rarest shingle it shares with a matching document.

    This is prefix filtering (Xiao, Wang, Lin and Yu, 2008). The overlap can include only that shingle and the more
    frequent ones, which bounds the other document's size by ``reach``. Shingles that occur in exactly the same
    documents share one key.
    """
    member_texts = texts.join(members, "doc_id", "left_semi")
    shingle_sets = materialize(
        map_texts(
            member_texts,
            partial(_shingles, similarity),
            "doc_id long, shingles array<long>",
        )
    )
    postings = shingle_sets.select(
        "doc_id", size("shingles").alias("size"), explode("shingles").alias("shingle")
    )
    doc_freqs = postings.groupBy("shingle").agg(
        count("*").alias("holders"), bit_xor(xxhash64("doc_id")).alias("key")
    )
    keys = join_hot(
        postings, doc_freqs.filter("holders > 1"), "shingle", "doc_id"
    ).groupBy("doc_id", "size", "holders", "key")
    max_overlap = F.sum("count").over(
        Window.partitionBy("doc_id").orderBy(desc("holders"), "key")
    )
    percent = similarity.percent
    prefixes = (
        keys.count()
        .withColumn("overlap", max_overlap)
        .filter(f"100 * overlap >= {percent}L * size")
    )
    max_size_expr = f"overlap * {100 + percent} DIV {percent} - size AS reach"
    return materialize(
        prefixes.selectExpr("doc_id", "key", "size", max_size_expr).join(
            members, "doc_id"
        )
    )


def _find_cross_component_pairs(
    members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return pairs from different components that share a key and satisfy each other's size bound (``reach``).

    The smaller document (``host``) is indexed and the other probes for it. Indexed rows are grouped by key and size,
    then split by whether they belong to the group's central component. A document probes only sizes within its
    bounds, and skips the central component's rows if it belongs to that component itself.
    """
    is_indexable = col("reach") >= col("size")
    groups = (
        members.filter(is_indexable)
        .groupBy("key", "size")
        .agg(
            max_by("component", struct("ties", "doc_id")).alias("central"),
            (F.min("component") < F.max("component")).alias("has_others"),
        )
    )
    groups_by_key = groups.groupBy("key").agg(
        collect_list(struct("size", "central", "has_others")).alias("groups")
    )
    eligible_groups = expr(
        f"filter(groups, g -> g.size <= least(size, reach) AND 100L * g.size >= {similarity.percent}L * size)"
    )
    member_groups = join_hot(members, groups_by_key, "key", "doc_id").select(
        *members.columns, explode(eligible_groups).alias("group")
    )
    is_central = col("component") == col("group.central")
    is_same_size = col("size") == col("group.size")
    probe_sides = array_compact(
        array(when(~is_central, True), when(col("group.has_others"), False))
    )
    member_groups = materialize(
        member_groups.filter(is_same_size | (size(probe_sides) > 0)).withColumn(
            "host_size", col("group.size")
        )
    )

    join_keys = ["key", "host_size", "side"]
    indexed = member_groups.filter(is_same_size).withColumn("side", is_central)
    indexed = indexed.select(
        *join_keys, struct("doc_id", "component", "reach").alias("host")
    )
    probes = member_groups.withColumn("side", explode(probe_sides)).select(
        *join_keys, "doc_id", "component", "size"
    )
    pairs = salted_join(indexed, probes, join_keys, ["host"]).filter(
        "component != host.component AND size <= host.reach AND (size > host_size OR doc_id > host.doc_id)"
    )
    return pairs.selectExpr("doc_id", "host.doc_id AS other").distinct()


def _filter_candidate_pairs(
    pairs: DataFrame, sketches: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            registers = _decode_registers(batch["registers"]), _decode_registers(
                batch["other_registers"]
            )
            sizes = batch["size"].to_numpy(), batch["other_size"].to_numpy()
            yield _filter_pairs(batch, similarity.is_plausible(*registers, *sizes))

    return map_batches(_join_pair_details(pairs, sketches), filter_batches, PAIR)


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    def compute_shingle_sets(column: pa.Array) -> list[np.ndarray]:
        encoded = column.dictionary_encode()
        shingles, offsets = similarity.sets(encoded.dictionary)
        return [
            shingles[offsets[row] : offsets[row + 1]]
            for row in encoded.indices.to_pylist()
        ]

    def meets_threshold(left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * overlap >= similarity.percent * (len(left) + len(right) - overlap)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text", "other_text"):
            yield _filter_pairs(
                batch,
                list(
                    map(
                        meets_threshold,
                        compute_shingle_sets(batch["text"]),
                        compute_shingle_sets(batch["other_text"]),
                    )
                ),
            )

    return map_batches(_join_pair_details(pairs, texts), filter_batches, PAIR)


def _join_pair_details(pairs: DataFrame, details: DataFrame) -> DataFrame:
    """Join ``details`` on ``doc_id`` and, with the column prefix ``other_``, on ``other``, which may be a hot key."""
    other_details = details.toDF(
        *["other" if name == "doc_id" else f"other_{name}" for name in details.columns]
    )
    pairs = materialize(pairs)
    return salted_join(pairs, other_details, ["other"], ["doc_id"]).join(
        details, "doc_id"
    )


def _filter_pairs(batch: pa.RecordBatch, mask: np.ndarray | list[bool]) -> Columns:
    return {
        name: batch[name].filter(pa.array(mask, pa.bool_()))
        for name in ("doc_id", "other")
    }


def _decode_registers(column: pa.Array) -> np.ndarray:
    return column_to_matrix(column, np.uint16, hyperminhash.BUCKETS)


def _sketch_batch(similarity: SimilaritySettings, batch: pa.RecordBatch) -> Columns:
    shingles, offsets = similarity.sets(batch["text"])
    return {
        "doc_id": batch["doc_id"],
        "size": np.diff(offsets),
        "digest": [
            xxhash.xxh3_128_digest(shingle_set)
            for shingle_set in np.split(shingles, offsets[1:-1])
        ],
        "registers": matrix_to_column(hyperminhash.sketch(shingles, offsets)),
    }


def _compute_band_keys(
    similarity: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in slice_batches(batches, "registers"):
        keys = similarity.band_keys(_decode_registers(batch["registers"]))
        offsets = np.arange(len(keys) + 1) * keys.shape[1]
        yield {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "keys": to_list_column(keys.ravel(), offsets),
        }


def _shingles(similarity: SimilaritySettings, batch: pa.RecordBatch) -> Columns:
    shingles, offsets = similarity.sets(batch["text"])
    return {
        "doc_id": batch["doc_id"],
        "shingles": to_list_column(shingles.view(np.int64), offsets),
    }
