"""Language-agnostic text statistics for quality filtering."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm.arrays import unique_per_row, row_sums
from skyledger.llm.tasks import to_struct_column, make_text_udf
from skyledger.llm.words import LOWER_CASE, Words

# ASCII character classes. Each produces a "<kind>_share" statistic: its fraction of the text's bytes.
CHARACTER_KINDS = {
    "capital": string.ascii_uppercase,
    "digit": string.digits,
    "stop": ".,;:",
    "exclamation": "!?",
    "symbol": "#$%&*+<=>@\\^_`{|}~",
}
STATISTICS = (
    "words",
    "mean_word_length",
    "words_per_line",
    "distinct_word_share",
    "stutter_share",
    "repeated_trigram_share",
    *(f"{kind}_share" for kind in CHARACTER_KINDS),
)
BYTE_TO_KIND = bytes(
    next(
        (
            index
            for index, characters in enumerate(CHARACTER_KINDS.values())
            if chr(byte) in characters
        ),
        255,
    )
    for byte in range(256)
)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a ``statistics`` struct with the ``STATISTICS`` of each full text. All are 0 for null or empty text.

    ``stutter_share`` is the fraction of words that repeat the preceding word.
    """
    fields = ", ".join(f"{name}: double" for name in STATISTICS)
    return docs.withColumn(
        "statistics",
        make_text_udf(docs.sparkSession, _compute_statistics, f"struct<{fields}>")(
            "text"
        ),
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = Words(texts, LOWER_CASE)
    word_counts = np.maximum(words.counts, 1)
    byte_counts = np.maximum(np.diff(words.bounds), 1)
    trigrams, offsets = words.shingles(3)
    repeated_trigrams = np.diff(offsets - unique_per_row(trigrams, offsets)[1])
    byte_kinds = np.frombuffer(words.data.tobytes().translate(BYTE_TO_KIND), np.uint8)
    columns = {
        "words": words.counts.astype(float),
        "mean_word_length": row_sums(words.lengths, words.offsets) / word_counts,
        "words_per_line": words.counts
        / (row_sums(words.data == ord("\n"), words.bounds) + 1),
        "distinct_word_share": np.diff(unique_per_row(words.hashes, words.offsets)[1])
        / word_counts,
        "stutter_share": row_sums(words.stutters(), words.offsets) / word_counts,
        "repeated_trigram_share": repeated_trigrams / np.maximum(np.diff(offsets), 1),
    }
    for index, kind in enumerate(CHARACTER_KINDS):
        columns[f"{kind}_share"] = (
            row_sums(byte_kinds == index, words.bounds) / byte_counts
        )
    return to_struct_column(columns)
