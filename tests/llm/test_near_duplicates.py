"""Tests for HyperMinHash and near-duplicate grouping against a brute-force pairwise comparison."""

import math
from itertools import combinations
from unittest.mock import patch

import duckdb
import numpy as np
import pytest

from skyledger.llm import hyperminhash, near_duplicates, queries
from skyledger.llm.arrays import unique_per_row
from skyledger.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.samples import (
    ASCII_LOWERCASE_MAP,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    empty_documents,
    edge_case_documents,
    random_text,
    shingles_of,
    split_words,
)


def brute_force_near_duplicates(texts: dict) -> set[tuple]:
    shingles = {
        doc_id: shingles_of(split_words((text or "").translate(ASCII_LOWERCASE_MAP)))
        for doc_id, text in texts.items()
    }
    group_ids = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 75 * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted((group_ids[left], group_ids[right]))
            group_ids = {
                doc_id: low if group_id == high else group_id
                for doc_id, group_id in group_ids.items()
            }
    return {
        (doc_id, len(shingles[doc_id]), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id in shingles
    }


def build_sketches(hashes: np.ndarray) -> np.ndarray:
    return hyperminhash.sketch(
        *unique_per_row(hashes.ravel(), np.arange(len(hashes) + 1) * hashes.shape[1])
    )


def test_register_encodes_leading_zeros_and_next_ten_bits():
    min_hash = 3 << 56 | 0b0001_1010101011_111 << 39
    registers = build_sketches(np.array([[min_hash, 3 << 56 | 1 << 55]], np.uint64))[0]
    assert registers[3] == 4 << 10 | 0b1010101011
    assert np.count_nonzero(registers) == 1


@pytest.mark.parametrize("size", [7, 70, 7000])
def test_pairs_at_threshold_share_lsh_band_and_pass_similarity_filter(size):
    hashes = np.random.default_rng(size).integers(
        2**64, size=(300, size * 8 // 7), dtype=np.uint64
    )
    left = build_sketches(hashes[:, :size])
    right = build_sketches(hashes[:, -size:])
    sizes = np.full(300, size)
    assert hyperminhash.estimate_jaccard(left, right, sizes, sizes)[
        0
    ].mean() == pytest.approx(0.75, abs=0.01)
    assert (
        (SimilaritySettings().band_keys(left) == SimilaritySettings().band_keys(right))
        .any(axis=1)
        .all()
    )
    assert SimilaritySettings().is_plausible(left, right, sizes, sizes).all()


def test_expected_collisions_match_observed_for_disjoint_sets():
    registers = build_sketches(
        np.random.default_rng(1).integers(2**64, size=(300, 2000), dtype=np.uint64)
    )
    left, right = np.triu_indices(300, 1)
    collisions = (
        ((registers[left] == registers[right]) & (registers[left] > 0))
        .sum(axis=1)
        .mean()
    )
    expected = hyperminhash.expected_collisions(np.array([2000]), np.array([2000]))[0]
    assert collisions == pytest.approx(expected, rel=0.1)


def test_groups_match_brute_force(spark):
    base = random_text("base", 150)
    passage = random_text("passage", 90)
    chain_words = random_text("road", 700).split()
    texts = [replace_random_words(base, i % 9, i) for i in range(160)]
    texts += [f"{random_text(i, i % 40)} {passage}" for i in range(80)]
    texts += [" ".join(chain_words[start : start + 103]) for start in range(0, 590, 14)]
    texts += [
        "a b c d e f g",
        "A b c d e f g h",
        "a b c d e f",
        "É x",
        "é x",
        "X\ty",
        "x  Y\n",
    ]
    actual = near_duplicate_groups(documents(spark, texts)).collect()
    assert sorted(map(tuple, actual)) == sorted(
        brute_force_near_duplicates(dict(enumerate(texts)))
    )


def test_groups_are_complete_when_bucket_centres_have_no_matches(spark, monkeypatch):
    empty_pairs_df = spark.createDataFrame([], "doc_id long, other long")
    monkeypatch.setattr(
        "skyledger.llm.near_duplicates._pairs_with_centres", lambda _: empty_pairs_df
    )
    texts = [replace_random_words(random_text(i % 5, 120), i % 4, i) for i in range(70)]
    actual = near_duplicate_groups(documents(spark, texts)).collect()
    assert sorted(map(tuple, actual)) == sorted(
        brute_force_near_duplicates(dict(enumerate(texts)))
    )


def test_large_near_duplicate_group_compares_few_candidate_pairs(spark):
    texts = [
        replace_random_words(random_text("base", 300), i % 17, i) for i in range(2000)
    ]
    with patch.object(
        near_duplicates, "_confirmed", wraps=near_duplicates._confirmed
    ) as confirmed_spy:
        groups = near_duplicate_groups(documents(spark, texts))
    assert groups.filter("doc_id % 17 <= 8 AND component_id != 0").count() == 0
    assert sum(
        call.args[0].count() for call in confirmed_spy.call_args_list
    ) < 0.02 * math.comb(len(texts), 2)


def test_deduplicating_edge_cases_preserves_columns_and_drops_only_duplicate(spark):
    docs = edge_case_documents(spark)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(
        row.doc_id for row in deduped_df.select("doc_id").collect()
    ) == sorted(set(EDGE_CASE_TEXTS) - {6})


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(empty_documents(spark)).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    expected = connection.sql(queries.NEAR_DUPLICATE_GROUPS_SQL).fetchall()
    assert sorted(
        map(tuple, queries.near_duplicates(spark, sample_dir).collect())
    ) == sorted(expected)
