"""Tests comparing scaled (FracMinHash) sketches with full shingle sets."""

import pytest
from pyspark.sql.functions import col

from skyledger.llm.fingerprints import (
    containment,
    containment_in_corpus,
    merge_sketches,
    rescale,
    estimate_jaccard,
    scaled_sketch,
    with_fingerprint,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    empty_documents,
    edge_case_documents,
    random_text,
    shingles_of,
    split_words,
)


def test_sketch_keeps_all_shingle_hashes_below_threshold(spark):
    texts = [random_text(1, 3000), "a b c d e a b c d e A B", " two\twords\n", "", None]
    full_sketch = scaled_sketch(col("text"), scale=1)
    rows = (
        documents(spark, texts)
        .select(
            "text", full_sketch, scaled_sketch(col("text"), 8), rescale(full_sketch, 8)
        )
        .collect()
    )
    for text, all_hashes, scaled_hashes, rescaled_hashes in rows:
        assert len(all_hashes) == len(shingles_of(split_words((text or "").lower())))
        assert (
            scaled_hashes
            == rescaled_hashes
            == sorted(value for value in all_hashes if value + 2**63 < 2**64 // 8)
        )


def test_estimates_containment_for_unequal_lengths_and_merged_sketches(spark):
    first_half = random_text("quote", 1200)
    second_half = random_text("rest", 1200)
    texts = (
        f"{first_half} {second_half}",
        f"{random_text(1, 40_000)} {first_half} {random_text(2, 40_000)}",
        f"{random_text(3, 9000)} {second_half}",
    )
    df = spark.createDataFrame([texts], "page string, book string, sequel string")
    sketches_df = df.select(
        *[scaled_sketch(col(name)).alias(name) for name in df.columns]
    )
    page, book, sequel = map(col, df.columns)
    estimates = (
        containment(page, book),
        estimate_jaccard(page, book),
        containment(page, merge_sketches(book, sequel)),
    )
    assert sketches_df.select(*estimates).first() == pytest.approx(
        (0.5, 1200 / 82_400, 1), rel=0.2
    )


def test_estimates_containment_in_corpus(spark):
    corpus = with_fingerprint(
        documents(spark, [random_text(1, 900), random_text(2, 900), None])
    )
    query_docs = with_fingerprint(
        documents(
            spark,
            [
                random_text(1, 400),
                f"{random_text(2, 900)} {random_text(3, 900)}",
                random_text(4, 400),
                "",
            ],
        )
    )
    assert dict(containment_in_corpus(query_docs, corpus).collect()) == pytest.approx(
        {0: 1, 1: 0.5, 2: 0}, abs=0.1
    )


def test_edge_case_rows_with_equal_text_have_equal_fingerprints(spark):
    docs = edge_case_documents(spark)
    fingerprinted_df = with_fingerprint(docs)
    assert fingerprinted_df.columns == docs.columns
    rows = fingerprinted_df.select(
        "text", "fingerprint", containment(col("sketch"), col("sketch"))
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and len(set(rows)) == len(
        {row.text for row in rows}
    )
    assert {row.fingerprint for row in rows if not split_words(row.text)} == {
        "8:"
    } and {row[2] for row in rows} == {1}


def test_empty_input_returns_no_fingerprints(spark):
    assert with_fingerprint(empty_documents(spark)).collect() == []
