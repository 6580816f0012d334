"""Predefined queries that run each operator on a directory containing the ``corpus.CORPUS_SCHEMAS`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, get, lit, size

from skyledger.llm import mixing, token_counts
from skyledger.llm.corpus import read_table
from skyledger.llm.decontamination import flag_contaminated
from skyledger.llm.near_duplicates import near_duplicate_groups
from skyledger.llm.personal_data import replace_personal_data
from skyledger.llm.quality import fit_quality_model, score_quality
from skyledger.llm.repeated_passages import remove_repeated_passages
from skyledger.llm.token_files import read_token_files, write_token_files
from skyledger.llm.toxicity import ClassifierChain, fit_toxicity_chain, score_toxicity
from skyledger.session import new_scratch_path

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
EOS_TOKEN_ID = 2
SURROGATE_SECRET_CONF = "spark.skyledger.surrogates.secret"
# A publicly known secret lets anyone confirm guesses of the original values. Set your own for anything but a demo.
DEMO_SURROGATE_SECRET = "trial"

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM words WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
overlaps_of AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT o.doc_id, other FROM overlaps_of o JOIN sizes a ON a.doc_id = o.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.size + b.size - common)),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, size
"""


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the passages of 50 or more words that occur earlier in the corpus."""
    return remove_repeated_passages(read_table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words ``plan_standard_mix`` takes from each document."""
    return mixing.build_mix_report(
        plan_standard_mix(read_table(spark, sf_dir, "documents"))
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a rule ensemble trained without the 20% holdout set."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_quality_model(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    score = col("quality_score")
    predicted = (score >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score"), predicted
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict toxicity (``score``) and spam probabilities with a classifier chain trained without the holdout set."""
    docs = read_table(spark, sf_dir, "documents")
    chain = fit_moderation_chain(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs, chain).select(
        "doc_id",
        (col("toxicity.toxic") > TOXICITY_THRESHOLD).alias("toxic"),
        col("toxicity.toxic").alias("score"),
        col("toxicity.spam").alias("spam_score"),
        is_held_out().alias("held_out"),
    )


def section_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's tokens, in total and by section (lead, body and footer)."""
    counted = token_counts.count_tokens(
        read_table(spark, sf_dir, "documents"),
        token_counts.split_into_sections(col("text")),
    )
    section_cols = [
        token_counts.tokens_in(name).cast("long").alias(f"{name}_tokens")
        for name in ("lead", "body", "footer")
    ]
    return counted.select(
        "doc_id", col("token_counts.total").alias("n_tokens"), *section_cols
    )


def personal_data_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace each document's personal data with surrogates, keyed by the secret set in ``SURROGATE_SECRET_CONF``."""
    key = spark.conf.get(SURROGATE_SECRET_CONF, DEMO_SURROGATE_SECRET).encode()
    replaced = replace_personal_data(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), key
    )
    return replaced.select(
        "doc_id", size("entities").alias("n_entities"), "entities", "text"
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with the benchmark items it contains."""
    return flag_contaminated(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``export_tokens`` on all documents."""
    return export_tokens(read_table(spark, sf_dir, "documents"))


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set used to evaluate classifiers."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def fit_moderation_chain(docs: DataFrame, labels: DataFrame) -> ClassifierChain:
    """Fit a classifier chain that predicts ``spam`` (low quality), then ``toxic``."""
    return fit_toxicity_chain(
        docs, labels.withColumn("spam", 1 - col("quality")), ["spam", "toxic"]
    )


def plan_standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 1.5 times the corpus size, cycling source weights 3, 1, 2, with at most two epochs per source."""
    weight = get(lit([3, 1, 2]), col("source_index") % 3)
    return mixing.plan_mix(docs, weight, mixing.MixSettings(volume=1.5, max_epochs=2))


def export_tokens(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write token files, by default to a new shared directory, and return each document's offset and checksum."""
    path = path or new_scratch_path(docs.sparkSession, "tokens")
    write_token_files(docs, path, EOS_TOKEN_ID)
    stored = read_token_files(docs.sparkSession, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))
