"""A quality classifier: a sparse ensemble of interpretable rules over text statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.llm.corpus import sample_labelled_docs
from skyledger.llm.rules import RuleEnsemble, fit_rule_ensemble
from skyledger.llm.text_statistics import STATISTICS, with_statistics


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_training_rows: int = 20_000,
) -> RuleEnsemble:
    """Fit a binary classifier for ``label`` on at most ``max_training_rows`` rows (see ``sample_labelled_docs``).

    Only the statistics of those rows are collected to the driver. Without labels the model scores every text 0.5.
    """
    sample = with_statistics(
        sample_labelled_docs(docs, labels, [label], max_training_rows)
    )
    table = (
        sample.select("doc_id", col("labels")[0].alias("label"), "statistics.*")
        .toArrow()
        .sort_by("doc_id")
    )
    return fit_rule_ensemble(
        {name: table[name].to_numpy() for name in STATISTICS}, table["label"].to_numpy()
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``statistics`` and ``quality_score`` (the probability of label 1), both computed from the full text alone.

    All rows are scored, including duplicates, and null text is treated as empty. Existing columns with either name
    are overwritten.
    """
    return with_statistics(docs).withColumn(
        "quality_score", model.probability(col("statistics"))
    )
