"""Tests for the quality rule ensemble and toxicity classifier chain: held-out accuracy, training and edge cases."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, struct

from skyledger.llm import queries
from skyledger.llm.corpus import read_table
from skyledger.llm.lasso import sigmoid
from skyledger.llm.quality import fit_quality_model, score_quality
from skyledger.llm.rules import evaluate_rule, fit_rule_ensemble
from skyledger.llm.text_statistics import with_statistics
from skyledger.llm.toxicity import (
    drop_toxic,
    fit_links,
    fit_toxicity_chain,
    score_toxicity,
)
from tests.conftest import get_sample_dir
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    empty_documents,
    edge_case_documents,
    random_text,
)


@pytest.fixture(scope="module")
def larger_dir() -> str:
    """Return the directory of a sample dataset with enough labels to learn rare words."""
    return get_sample_dir("sf0.1")


def held_out_f1(scored_df, labels, predicted, actual) -> float:
    held_out_df = scored_df.filter("held_out").select("doc_id", predicted)
    rows = held_out_df.join(labels.select("doc_id", actual), "doc_id").collect()
    return (
        2
        * sum(y_pred and y_true for _, y_pred, y_true in rows)
        / sum(y_pred + y_true for _, y_pred, y_true in rows)
    )


def test_detects_low_quality_held_out_documents(spark, larger_dir):
    scored_df = queries.quality_scores(spark, larger_dir)
    labels = read_table(spark, larger_dir, "labels")
    assert (
        held_out_f1(scored_df, labels, col("predicted") == 0, col("quality") == 0)
        > 0.97
    )


def test_detects_toxic_held_out_documents(spark, larger_dir):
    scored_df = queries.toxicity_scores(spark, larger_dir)
    labels = read_table(spark, larger_dir, "labels")
    assert held_out_f1(scored_df, labels, col("toxic"), col("toxic") == 1) > 0.95
    assert (
        held_out_f1(scored_df, labels, col("spam_score") > 0.5, col("quality") == 0)
        > 0.9
    )


def test_computes_statistics_for_short_text(spark):
    assert with_statistics(
        documents(spark, ["Go go go go!\n#1."])
    ).first().statistics.asDict() == {
        "words": 5,
        "mean_word_length": 12 / 5,
        "words_per_line": 2.5,
        "distinct_word_share": 3 / 5,
        "stutter_share": 2 / 5,
        "repeated_trigram_share": 0,
        **dict.fromkeys(
            [
                "capital_share",
                "digit_share",
                "stop_share",
                "exclamation_share",
                "symbol_share",
            ],
            1 / 16,
        ),
    }


def test_rule_ensemble_learns_conjunction_with_few_rules_and_spark_scores_match(spark):
    features = dict(zip("xyz", np.random.default_rng(0).random((3, 1500))))
    labels = ((features["x"] > 0.4) & (features["y"] <= 0.7)).astype(int)
    model = fit_rule_ensemble(features, labels, penalty=2)
    expected = sigmoid(
        model.intercept
        + sum(
            weight * evaluate_rule(rule, features)
            for rule, weight in model.weights.items()
        )
    )
    assert len(model.weights) <= 12 and ((expected > 0.5) == labels).mean() > 0.995
    assert " and " in str(model)
    scores = (
        spark.createDataFrame(pa.table(features))
        .select(model.probability(struct(*"xyz")))
        .collect()
    )
    assert np.allclose([score for score, in scores], expected)


def test_chain_uses_earlier_classifier_only_if_predictive_out_of_fold():
    rng = np.random.default_rng(0)
    fold_ids = np.arange(900) % 3
    first_labels = (rng.random(900) < 0.2).astype(int)
    second_labels = first_labels * (rng.random(900) < 0.5)

    def fit_chain_weight(features: np.ndarray) -> float:
        return fit_links(
            features.astype(np.float32),
            np.column_stack([first_labels, second_labels]),
            fold_ids,
            0.3,
        )[1][1][-1]

    assert (
        fit_chain_weight(np.eye(8)[rng.integers(8, size=900)] * first_labels[:, None])
        > 2
    )
    # These features also predict the first category perfectly, but each only within a single fold.
    assert fit_chain_weight(np.eye(3)[fold_ids] * first_labels[:, None]) <= 0


def test_three_category_chain_scores_full_text(spark):
    # The insults and threats are words made up for the test.
    toxic_suffixes = {
        1: "Zorgling! zorgish",
        2: "quaxxing quaxxed",
        3: "zorgful zorgs quaxxes quaxxer",
    }
    docs = documents(
        spark,
        [
            f"{random_text(n, 30 + n % 200)} {toxic_suffixes.get(n % 10, '')}"
            for n in range(700)
        ],
    )
    label_exprs = {
        "insult": "doc_id % 10 IN (1, 3)",
        "threat": "doc_id % 10 IN (2, 3)",
        "toxic": "doc_id % 10 IN (1, 2, 3)",
    }
    labels = docs.selectExpr(
        "doc_id", *[f"{expr} AS {name}" for name, expr in label_exprs.items()]
    )
    chain = fit_toxicity_chain(
        docs, labels.filter("doc_id < 500"), list(label_exprs), max_training_rows=400
    )
    for row in (
        score_toxicity(docs, chain)
        .join(labels.filter("doc_id >= 500"), "doc_id")
        .collect()
    ):
        assert [probability > 0.5 for probability in row.toxicity] == [
            row[name] for name in label_exprs
        ]
    long_texts = [
        random_text("long", 5000),
        random_text("long", 5000) + " ZORGISH zorgling" * 10,
    ]
    assert [
        row.doc_id
        for row in drop_toxic(
            documents(spark, long_texts), chain, ["insult", "threat"]
        ).collect()
    ] == [0]


@pytest.mark.parametrize(
    "marks",
    [[], [(1, 1), (2, 1)], [(1, 0), (5, 1), (5, 0), (7, 1), (4, None), (None, 1)]],
)
def test_scores_all_edge_case_rows_regardless_of_labels(spark, marks):
    docs = edge_case_documents(spark)
    labels = spark.createDataFrame(marks, "doc_id long, mark int").coalesce(1)
    chain = fit_toxicity_chain(
        docs, labels.withColumn("again", col("mark")), ["mark", "again"]
    )
    scored_df = score_toxicity(
        score_quality(docs, fit_quality_model(docs, labels, "mark")), chain
    )
    assert (
        scored_df.columns == drop_toxic(docs, chain, ["mark"]).columns == docs.columns
    )
    rows = scored_df.select("text", "quality_score", "toxicity.*").collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for row in rows for score in row[1:]
    )
    assert len({(row.text or "", *row[1:]) for row in rows}) == len(
        {row.text or "" for row in rows}
    )
    assert marks or {score for row in rows for score in row[1:]} == {0.5}


def test_empty_input_returns_no_scores(spark):
    docs = empty_documents(spark)
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert score_quality(docs, fit_quality_model(docs, labels)).collect() == []
    assert (
        score_toxicity(docs, fit_toxicity_chain(docs, labels, ["quality"])).collect()
        == []
    )
