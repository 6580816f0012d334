"""Corpus pipeline: filter toxic documents, remove near duplicates, decontaminate, mix sources and tokenize.

    spark-submit --conf spark.checkpoint.dir=SHARED --conf spark.skyledger.corpus.output=OUT corpus_pipeline.py INPUTS

Each stage reads the output of the previous one. Intermediate results are written as Parquet to truncate the lineage
between stages.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from skyledger.llm.corpus import read_table
from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.mixing import materialize_mix
from skyledger.llm.near_duplicates import drop_near_duplicates
from skyledger.llm.queries import (
    TOXICITY_THRESHOLD,
    export_tokens,
    fit_moderation_chain,
    plan_standard_mix,
)
from skyledger.llm.toxicity import drop_toxic
from skyledger.session import build_session, new_scratch_path

OUTPUT_SETTING = "spark.skyledger.corpus.output"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier chain on the labelled documents and drop the documents it classifies as toxic."""
    return drop_toxic(
        docs,
        fit_moderation_chain(docs, read_table(spark, sf_dir, "labels")),
        ["toxic"],
        TOXICITY_THRESHOLD,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the mix plan, trimming partially sampled ones to their selected blocks."""
    return materialize_mix(docs, plan_standard_mix(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to the ``OUTPUT_SETTING`` directory (a new one if unset) and return an index of their contents."""
    return export_tokens(docs, spark.conf.get(OUTPUT_SETTING, None))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the output of the last stage.

    The second stage drops null ids and deduplicates by id. Null and empty texts pass the filters but are dropped during
    mixing because they have no words. Long texts are evaluated without truncation. Empty input gives an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()
