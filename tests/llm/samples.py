"""Synthetic documents and pure-Python reference implementations of the text functions."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

# Names that the operators use for their own intermediate or output columns.
CONFLICTING_COLUMN_NAMES = """size start count row key other part block words cuts number sketch fingerprint labels statistics
    quality_score toxicity token_counts entities mentions component_id kept digest source_index ids file""".split()
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: object, words: int) -> str:
    """Generate a deterministic sequence of random words, distinct for each seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("aeioubdklmnrsté", k=rng.randint(2, 9)))
        for _ in range(words)
    )


def replace_random_words(text: str, num_replacements: int, seed: object) -> str:
    """Replace ``num_replacements`` randomly chosen words, often with the same few stop words."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = rng.choice(["the", "of", random_text((seed, index), 1)])
    return " ".join(words)


def documents(
    spark: SparkSession, texts: list[str | None] | dict[int, str | None]
) -> DataFrame:
    """Create a documents DataFrame with at most three partitions, using dict keys or list indices as IDs."""
    rows = list(texts.items() if isinstance(texts, dict) else enumerate(texts))
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


LONG_TEXT = random_text("long", 200_000)
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n", "a"),
    (4, "one", "b"),
    (5, random_text("twin", 80), "a"),
    (5, random_text("twin", 80), "a"),
    (6, random_text("twin", 80), None),
    (7, "aaa first of two", "b"),
    (7, "zzz second of two", "b"),
    (None, random_text("nameless", 60), "b"),
    (-(2**63), "日本語 😀 x  y\x00z " + "w" * 300, "é"),
    (2**63 - 1, LONG_TEXT, "a"),
]
# Expected text for each ID after ``deduplicate_by_doc_id``.
EDGE_CASE_TEXTS = {
    doc_id: text for doc_id, text, _ in EDGE_CASE_ROWS if doc_id is not None
}


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, empty and very long texts, ties, duplicate rows and IDs, and conflicting column names."""
    df = spark.createDataFrame(
        EDGE_CASE_ROWS, "doc_id long, text string, source string"
    ).coalesce(2)
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns({**extra_columns, "odd.name": create_map(lit(1), lit(2))})


def empty_documents(spark: SparkSession) -> DataFrame:
    """Create an empty DataFrame with the schema of ``edge_case_documents``."""
    return spark.createDataFrame([], edge_case_documents(spark).schema).coalesce(1)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(words: list[str], width: int = 5) -> set[tuple[str, ...]]:
    """Return the distinct word shingles. A non-empty sequence shorter than ``width`` forms a single shingle."""
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}
