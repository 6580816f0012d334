"""Tests for repeated passage removal against a brute-force sliding-window search."""

import random
from collections import defaultdict

import pytest

from skyledger.llm.repeated_passages import PassageSettings, remove_repeated_passages
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    empty_documents,
    edge_case_documents,
    random_text,
    split_words,
)


def assert_matches_brute_force(result_df, texts: dict, min_words: int) -> None:
    words = {doc_id: split_words(text) for doc_id, text in texts.items()}
    ngram_index = defaultdict(list)
    for doc_id in sorted(words):
        for start in range(len(words[doc_id]) - min_words + 1):
            ngram_index[" ".join(words[doc_id][start : start + min_words])].append(
                (doc_id, start)
            )
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for occurrences in (
        occurrences for occurrences in ngram_index.values() if len(occurrences) > 1
    ):
        for i, (doc_id, start) in enumerate(occurrences):
            repeated[doc_id].update(range(start, start + min_words))
            removed[doc_id].update(range(start, start + min_words) if i else ())

    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        doc_words, removed_positions = words[row.doc_id], removed[row.doc_id]
        assert (row.n_words, row.repeated_words, row.removed_words) == (
            len(doc_words),
            len(repeated[row.doc_id]),
            len(removed_positions),
        )
        assert [
            pos for start, end in row.removed for pos in range(start, end)
        ] == sorted(removed_positions)
        assert split_words(row.text) == [
            word for pos, word in enumerate(doc_words) if pos not in removed_positions
        ]
        assert removed_positions or row.text == texts[row.doc_id]


def test_default_minimum_passage_length_is_fifty_words(spark):
    long = random_text("long enough", 50)
    short = random_text("too short", 49)
    texts = [f"Start {long} and {short} end.", f"Über\n{long}\n\nalso {short}", long]
    rows = remove_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [texts[0], f"Über\nalso {short}", ""]
    assert [row.repeated_words for row in rows] == [50, 50, 50]


@pytest.mark.parametrize("max_sorted", [1, 6, 10_000])
def test_hot_and_sorted_seeds_match_brute_force(spark, max_sorted):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(60)]
    texts += [
        replace_random_words(random_text("base", 80), i % 6, i) for i in range(30)
    ] + ["la " * 70, "la di " * 30]
    result_df = remove_repeated_passages(
        documents(spark, texts), PassageSettings(12, 4, max_sorted)
    )
    assert_matches_brute_force(result_df, dict(enumerate(texts)), 12)


def test_high_frequency_passage_matches_brute_force(spark):
    shared = random_text("shared", 70)
    texts = [
        f"{random_text(n, n % 60)} {shared if n % 3 == 0 else random_text(n // 2, 400)} {random_text(-n, 9)}"
        for n in range(1800)
    ]
    assert_matches_brute_force(
        remove_repeated_passages(documents(spark, texts)), dict(enumerate(texts)), 50
    )


def test_edge_cases_match_brute_force(spark):
    assert_matches_brute_force(
        remove_repeated_passages(edge_case_documents(spark)), EDGE_CASE_TEXTS, 50
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(empty_documents(spark)).collect() == []
