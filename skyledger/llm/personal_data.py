"""Replace personal data and secrets with surrogates that are consistent across a corpus."""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from skyledger.llm.entities import PREFILTER_PATTERN, find_mentions
from skyledger.llm.surrogates import propose_surrogate, format_surrogate
from skyledger.llm.tasks import Columns, map_batches, make_text_udf
from skyledger.operators.joins import salted_join
from skyledger.session import materialize

SPAN_SCHEMA = "start: long, end: long, kind: string"
SPAN_FIELDS = [("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace every entity mention in ``text`` and add ``entities``: each surrogate's output span and kind.

    ``entities.IDENTIFIER_PATTERNS`` and ``entities.PERSON_RE`` define what is detected. An entity gets the same
    surrogate across documents and spellings. Surrogates are unique per entity and, except for given names, never
    equal a real value in the corpus. The same secret ``key`` gives the same surrogates in another corpus, unless
    they collide there.

    All rows are returned, including duplicates, and texts are scanned in full. Texts without mentions, including null
    and empty ones, are unchanged and never shuffled. An existing ``entities`` column is overwritten.
    """
    if not key:
        raise ValueError("Surrogates need a key.")
    spark = docs.sparkSession
    detect_udf = make_text_udf(
        spark, _detect_mentions, f"array<struct<{SPAN_SCHEMA}, value: string>>"
    ).asNondeterministic()
    scanned = docs.select(
        struct("*").alias("row"), detect_udf("text").alias("mentions")
    )
    affected = materialize(
        scanned.filter("size(mentions) > 0").withColumn(
            "number", monotonically_increasing_id()
        )
    )
    mentions = materialize(affected.select("number", inline("mentions")))
    surrogates = assign_surrogates(mentions.select("kind", "value").distinct(), key)
    edits = salted_join(mentions, surrogates, ["kind", "value"], ["number"]).groupBy(
        "number"
    )
    edits = edits.agg(
        sort_array(collect_list(struct("start", "end", "kind", "surrogate"))).alias(
            "edits"
        )
    )

    rewrite_udf = make_text_udf(
        spark,
        _rewrite_texts,
        f"struct<text: string, entities: array<struct<{SPAN_SCHEMA}>>>",
    )
    rewritten = affected.join(edits, "number").select(
        "row", rewrite_udf("row.text", "edits").alias("new")
    )
    updated_row = (
        col("row")
        .withField("text", col("new.text"))
        .withField("entities", col("new.entities"))
    )
    unchanged = scanned.filter("size(mentions) = 0").select("row.*")
    unchanged = unchanged.withColumn(
        "entities", array().cast(f"array<struct<{SPAN_SCHEMA}>>")
    )
    return unchanged.union(rewritten.select(updated_row.alias("row")).select("row.*"))


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Add a ``surrogate`` to distinct entities (``kind``, ``value``), checking for collisions across all of them.

    A candidate is rejected if it is a real value or already assigned. If several entities get the same candidate, it
    is assigned to the one with the smallest value. Unassigned entities retry with their next candidate.
    """
    pending = entities = materialize(entities)
    reserved = entities.filter("kind != 'given_name'").selectExpr(
        "kind", "value AS surrogate"
    )
    assignments = []
    for attempt in count():
        candidates = map_batches(
            pending,
            partial(_propose_surrogates, key, attempt),
            "kind string, value string, surrogate string",
        )
        available = candidates.join(reserved, ["kind", "surrogate"], "left_anti")
        assignments.append(
            materialize(
                available.groupBy("kind", "surrogate").agg(
                    F.min("value").alias("value")
                )
            )
        )
        reserved = reserved.union(assignments[-1].drop("value"))
        pending = materialize(
            pending.join(assignments[-1], ["kind", "value"], "left_anti")
        )
        if not pending.count():
            return reduce(DataFrame.union, assignments)


def _detect_mentions(texts: pa.Array) -> pa.Array:
    prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    mentions = [
        find_mentions(text.as_py()) if matched else []
        for text, matched in zip(texts, prefilter_mask)
    ]
    return pa.array(
        mentions, pa.list_(pa.struct([*SPAN_FIELDS, ("value", pa.string())]))
    )


def _propose_surrogates(
    key: bytes, attempt: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        surrogates = [
            propose_surrogate(key, entity["kind"], entity["value"], attempt)
            for entity in batch.to_pylist()
        ]
        yield {
            "kind": batch["kind"],
            "value": batch["value"],
            "surrogate": pa.array(surrogates, pa.string()),
        }


def _rewrite_texts(texts: pa.Array, edits: pa.Array) -> pa.Array:
    rewritten = map(_apply_edits, texts.to_pylist(), edits.to_pylist())
    return pa.array(
        rewritten,
        pa.struct(
            [("text", pa.string()), ("entities", pa.list_(pa.struct(SPAN_FIELDS)))]
        ),
    )


def _apply_edits(text: str, edits: list[dict]) -> tuple[str, list[tuple]]:
    parts, spans, cursor, shift = [], [], 0, 0
    for start, end, kind, surrogate in map(dict.values, edits):
        replacement = format_surrogate(kind, text[start:end], surrogate)
        parts += [text[cursor:start], replacement]
        spans.append((start + shift, start + shift + len(replacement), kind))
        cursor = end
        shift = shift + len(replacement) - (end - start)
    return "".join([*parts, text[cursor:]]), spans
