"""Tests comparing tokenization, ragged arrays, running totals, connected components and lasso with reference results."""

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.components import connected_components
from skyledger.llm.corpus import (
    sample_labelled_docs,
    deduplicate_by_doc_id,
    with_start_offset,
)
from skyledger.llm.lasso import fit_lasso_logistic, sigmoid
from skyledger.llm.words import LOWER_CASE, Words
from tests.llm.samples import (
    ASCII_LOWERCASE_MAP,
    EDGE_CASE_TEXTS,
    documents,
    edge_case_documents,
    shingles_of,
    split_words,
)

TEXT_FRAGMENTS = ["a", "A", "é", "É", "\x00", " ", "\n", "\x0b", " ", "x" * 7, "y" * 50]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=8,
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words(pa.array(["cut off", *texts], pa.string())[1:], LOWER_CASE)
    expected_words = [
        split_words((text or "").translate(ASCII_LOWERCASE_MAP)) for text in texts
    ]
    flat_words = [word for doc_words in expected_words for word in doc_words]
    assert words.counts.tolist() == list(map(len, expected_words))
    assert (
        len(set(zip(flat_words, words.hashes)))
        == len(set(flat_words))
        == len(set(words.hashes))
    )
    shingles, offsets = words.shingle_sets()
    assert np.diff(offsets).tolist() == [
        len(shingles_of(doc_words)) for doc_words in expected_words
    ]
    assert len(set(shingles)) == len(set().union(*map(shingles_of, expected_words)))


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_features_are_independent_of_batching(texts):
    batched = Words(pa.array(texts, pa.string()))
    per_text = [Words(pa.array([text], pa.string())) for text in texts]
    for extract in (Words.tails, Words.stutters, lambda words: words.shingles()[0]):
        assert extract(batched).tolist() == [
            value for words in per_text for value in extract(words)
        ]


def test_deduplicates_by_doc_id_and_preserves_columns(spark):
    docs = edge_case_documents(spark)
    deduplicated_df = deduplicate_by_doc_id(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(
        map(tuple, deduplicated_df.select("doc_id", "text").collect())
    ) == sorted(EDGE_CASE_TEXTS.items())


def test_sample_respects_limit_and_includes_only_existing_fully_labelled_docs(spark):
    rows = [(doc_id, 0, 1) for doc_id in range(2, 100)] + [
        (0, None, 1),
        (2, 1, None),
        (None, 1, 1),
    ]
    docs = documents(spark, ["text"] * 6)
    labels = spark.createDataFrame(rows, "doc_id long, a int, b int")
    labels_by_doc_id = {
        row.doc_id: row.labels
        for row in sample_labelled_docs(docs, labels, ["a", "b"], 10).collect()
    }
    assert labels_by_doc_id == {2: [1, 1], 3: [0, 1], 4: [0, 1], 5: [0, 1]}
    assert sample_labelled_docs(docs, labels, ["a", "b"], 3).count() == 3


def test_start_offsets_are_running_totals_across_partitions(spark):
    rows = (
        with_start_offset(
            spark.range(500).selectExpr("id", "id % 7 AS size"), "size", "id"
        )
        .orderBy("id")
        .collect()
    )
    assert [row.start for row in rows] == list(
        accumulate((n % 7 for n in range(499)), initial=0)
    )


def test_connected_components_of_long_path_star_and_self_loop(spark):
    edges = (
        [(node, node + 1) for node in range(300)]
        + [(node, -5) for node in range(1000, 4000)]
        + [(777, 777)]
    )
    random.Random(0).shuffle(edges)
    components = {}
    for row in connected_components(
        spark.createDataFrame(edges, "doc_id long, other long")
    ).collect():
        components.setdefault(row.component, []).append(row.doc_id)
    assert sorted(map(sorted, components.values())) == [
        [-5, *range(1000, 4000)],
        list(range(301)),
        [777],
    ]


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = (rng.random((2000, 80)) < 0.3).astype(float)
    labels = (
        rng.random(2000) < sigmoid(3 * features[:, 0] - 2 * features[:, 1] - 1)
    ).astype(int)
    intercept, weights = fit_lasso_logistic(features, labels, penalty=25)
    gradient = (labels - sigmoid(intercept + features @ weights)) @ features
    assert weights[0] > 2 and weights[1] < -1 and np.count_nonzero(weights) <= 4
    assert np.allclose(
        gradient[weights != 0], 25 * np.sign(weights[weights != 0]), atol=0.5
    )
    assert np.abs(gradient[weights == 0]).max() <= 25.5
    assert fit_lasso_logistic(features, labels, penalty=25, lowest=0)[1].min() == 0
