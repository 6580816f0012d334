"""FracMinHash document sketches, implemented with built-in Spark functions only.

A sketch retains every shingle hash in the lowest ``1 / scale`` of the hash range (Irber et al., 2022). Retention
depends only on the shingle itself, so the sketch of a union is the union of the sketches, and texts of very different
lengths can be compared. Sketches are compatible only if they use the same scale and shingle width.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from skyledger.llm.corpus import evaluate_once, join_hot
from skyledger.llm.words import SHINGLE_WORDS, lower_case_words

DEFAULT_SCALE = 8


def scaled_sketch(
    text: Column, scale: int = DEFAULT_SCALE, width: int = SHINGLE_WORDS
) -> Column:
    """Return the full text's sketch as a sorted array of hashes, using shingles of ``width`` lowercase words.

    A text with fewer than ``width`` words is treated as a single shingle. Null, empty and blank texts produce an empty
    sketch, and short texts may too.
    """

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - width, lit(0)))
        hashes = transform(
            starts,
            lambda start: xxhash64(*[get(words, start + i) for i in range(width)]),
        )
        return when(size(words) > 0, hashes).otherwise(array())

    hashes = evaluate_once(
        transform(lower_case_words(text), lambda word: xxhash64(word)), hash_shingles
    )
    return sort_array(array_distinct(rescale(hashes, scale)))


def rescale(sketch: Column, scale: int) -> Column:
    """Downsample a sketch to a larger ``scale``. The result is identical to a sketch built at that scale."""
    return F.filter(sketch, lambda value: value <= 2**64 // scale - 2**63 - 1)


def merge_sketches(sketch: Column, other: Column) -> Column:
    """Return the sketch of the union of both texts' shingles."""
    return sort_array(array_union(sketch, other))


def containment(sketch: Column, other: Column) -> Column:
    """Estimate the fraction of the first text's shingles that appear in the second, regardless of text length.

    An empty ``sketch`` carries no information, so it scores 1 against another empty sketch and 0 otherwise.
    """
    ratio = try_divide(size(array_intersect(sketch, other)), size(sketch))
    return coalesce(ratio, (size(other) == 0).cast("double"))


def estimate_jaccard(sketch: Column, other: Column) -> Column:
    """Estimate the Jaccard similarity, returning 1 if both sketches are empty."""
    similarity = try_divide(
        size(array_intersect(sketch, other)), size(array_union(sketch, other))
    )
    return coalesce(similarity, lit(1.0))


def as_fingerprint(sketch: Column, scale: int = DEFAULT_SCALE) -> Column:
    """Serialize a sketch to a string: its scale, a colon, and 16 hexadecimal digits per hash."""
    hex_digits = array_join(
        transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), ""
    )
    return concat(lit(f"{scale}:"), lower(hex_digits))


def with_fingerprint(docs: DataFrame, scale: int = DEFAULT_SCALE) -> DataFrame:
    """Add or overwrite the ``sketch`` and ``fingerprint`` columns. Rows are not deduplicated."""
    sketched_docs = docs.withColumn("sketch", scaled_sketch(col("text"), scale))
    return sketched_docs.withColumn("fingerprint", as_fingerprint(col("sketch"), scale))


def containment_in_corpus(sketched_docs: DataFrame, corpus: DataFrame) -> DataFrame:
    """Estimate ``containment`` in the entire ``corpus`` for each ``doc_id`` with a non-empty sketch.

    The merged corpus sketch is unbounded in size, so it is stored as one row per hash.
    """
    corpus_hashes = (
        corpus.select(explode("sketch").alias("hash"))
        .distinct()
        .withColumn("known", lit(1))
    )
    doc_hashes = sketched_docs.select("doc_id", explode("sketch").alias("hash"))
    joined = join_hot(doc_hashes, corpus_hashes, "hash", "doc_id", "left")
    return joined.groupBy("doc_id").agg(
        (count("known") / count("*")).alias("containment")
    )
