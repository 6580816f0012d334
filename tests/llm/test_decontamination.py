"""Tests comparing containment search with a brute-force check of every document and benchmark item pair."""

import re

import pytest

from skyledger.llm import queries
from skyledger.llm.corpus import read_table
from skyledger.llm.decontamination import (
    ContainmentSettings,
    choose_bands,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    empty_documents,
    edge_case_documents,
    random_text,
    shingles_of,
)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string").coalesce(1)


def brute_force_contamination(texts, items) -> list[tuple]:
    def build_shingle_sets(rows):
        return [
            (
                key,
                shingles_of(
                    re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
                ),
            )
            for key, text in rows
        ]

    doc_shingles = build_shingle_sets(texts)
    item_shingles = [entry for entry in build_shingle_sets(items) if entry[1]]
    scored_pairs = (
        (doc_id, item_id, len(item & doc) / len(item))
        for doc_id, doc in doc_shingles
        for item_id, item in item_shingles
    )
    return sorted(pair for pair in scored_pairs if pair[2] >= 0.75)


def test_chooses_widest_lsh_bands_for_similarity():
    for jaccard, expected_rows in ((0.2, 1), (0.5, 2), (0.9, 4)):
        bands, rows_per_band = choose_bands(jaccard, 1e-4)
        assert rows_per_band == expected_rows and (
            1 - jaccard**expected_rows
        ) ** bands <= 1e-4 < (1 - jaccard**expected_rows) ** (bands - 1)


@pytest.mark.parametrize("block_bytes", [8000, 2**20])
def test_finds_exact_edited_and_partial_leaks_of_all_sizes(spark, block_bytes):
    items = [random_text(("item", n), 8 + n * n // 6) for n in range(45)]
    texts = []
    for n, item in enumerate(items):
        for leak in (
            item,
            item.upper().replace(" ", ", "),
            replace_random_words(item, 1 + n // 12, n),
            item[: len(item) * 4 // 5],
        ):
            texts.append(
                f"{random_text(len(texts), len(texts) * 37 % 3000)}\n{leak} {random_text(-len(texts), n % 3 * 200)}"
            )
    leaks_df = find_leaks(
        documents(spark, texts),
        make_benchmark_df(spark, enumerate(items)),
        ContainmentSettings(block_bytes=block_bytes),
    )
    expected = brute_force_contamination(enumerate(texts), enumerate(items))
    assert (
        90 < len(expected) < 180 and sorted(map(tuple, leaks_df.collect())) == expected
    )


def test_finds_all_single_shingle_items(spark):
    items = [random_text(("tiny", n), 5) for n in range(600)]
    texts = [
        f"{random_text(n, 40 + n % 16)} {item} {random_text(-n, 40)}"
        for n, item in enumerate(items)
    ]
    leaks_df = find_leaks(
        documents(spark, texts), make_benchmark_df(spark, enumerate(items))
    )
    assert sorted(map(tuple, leaks_df.collect())) == [(n, n, 1) for n in range(600)]


def test_benchmark_leaks_query_matches_brute_force(spark, sample_dir):
    docs, items = (
        read_table(spark, sample_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    expected = [
        leak[:2] for leak in brute_force_contamination([row[:2] for row in docs], items)
    ]
    rows = queries.benchmark_leaks(spark, sample_dir).collect()
    assert len(rows) == len(docs) and all(
        row.contaminated == bool(row.item_ids) for row in rows
    )
    assert (
        sorted((row.doc_id, item_id) for row in rows for item_id in row.item_ids)
        == expected
        != []
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "One."),
        (5, "second"),
        *[(None, LONG_TEXT[-150:])] * 2,
    ]
    docs = edge_case_documents(spark)
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, items))
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.select("doc_id").collect()) == sorted(
        set(EDGE_CASE_TEXTS) - {4, 2**63 - 1}
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        flag_contaminated(
            empty_documents(spark), make_benchmark_df(spark, [(1, random_text(1, 20))])
        ).collect()
        == []
    )
    assert flag_contaminated(
        documents(spark, ["a"]), make_benchmark_df(spark, [])
    ).collect() == [(0, False, 0, [])]
