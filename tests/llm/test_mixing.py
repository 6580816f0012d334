"""Tests for source mixing: token targets, blocks, shards and materialized documents."""

from collections import Counter, defaultdict
from statistics import pvariance

import pytest
from pyspark.sql.functions import col, collect_list, lit

from skyledger.llm import queries
from skyledger.llm.mixing import (
    MixSettings,
    build_mix_report,
    materialize_mix,
    permute_index,
    plan_mix,
    weights_by_name,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    empty_documents,
    edge_case_documents,
    random_text,
    split_words,
)


def make_source_documents(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id long, source string, text string"
    ).coalesce(2)


def compute_expected_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}, {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [name for name in weights if scale * weights[name] > 2 * sizes[name]]
        if not capped:
            return targets | {name: scale * weight for name, weight in weights.items()}
        targets |= {name: 2 * sizes[name] for name in capped}
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def assert_meets_default_targets(report: list) -> None:
    sizes, sampled_tokens = Counter(), Counter()
    for row in report:
        sizes[row.source] += row.size
        sampled_tokens[row.source] += row.taken
    targets = compute_expected_targets(sizes)
    for row in report:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            0 <= row.taken <= 2 * row.size
            and abs(sampled_tokens[row.source] - row.target) <= 0.5
        )


def test_permute_index_returns_key_dependent_permutation(spark):
    indexes = spark.range(1, 70).selectExpr(
        "id AS count", "explode(sequence(0, id - 1)) AS index"
    )
    permutations = [
        collect_list(permute_index(col("index"), col("count"), lit(key)))
        for key in (1, 2)
    ]
    for count, first, second in indexes.groupBy("count").agg(*permutations).collect():
        assert sorted(first) == sorted(second) == list(range(count))
        assert count < 10 or sorted(first) != first != second


def test_source_mix_meets_targets_without_python_udfs(spark, sample_dir):
    report = queries.source_mix(spark, sample_dir)
    assert_meets_default_targets(report.collect())
    assert not any(
        keyword in report._jdf.queryExecution().toString()
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_shards_are_full_randomly_mixed_and_independent_of_partitioning(spark):
    docs = make_source_documents(
        spark,
        [
            (n, "hot" if n % 3 else ("rare", "unwanted")[n % 2], random_text(n, n % 90))
            for n in range(600)
        ],
    )
    weight = weights_by_name({"hot": 1, "rare": 1})
    settings = MixSettings(block_tokens=8, shard_blocks=32)
    pieces = plan_mix(docs, weight, settings).pieces.collect()
    assert sorted(pieces) == sorted(
        plan_mix(docs.repartition(5), weight, settings).pieces.collect()
    )

    slots, token_usage = defaultdict(list), Counter()
    for piece in pieces:
        slots[piece.shard, piece.slot, piece.source_index] += range(
            piece.slot_offset, piece.slot_offset + piece.tokens
        )
        token_usage.update(
            (piece.doc_id, piece.epoch, piece.doc_offset + i)
            for i in range(piece.tokens)
        )
    assert set(token_usage.values()) == {1} and all(
        offset < doc_id % 90 for doc_id, _, offset in token_usage
    )
    assert all(
        sorted(offsets) == list(range(len(offsets))) for offsets in slots.values()
    )
    assert sum(len(offsets) != 8 for offsets in slots.values()) <= len(
        {(p.source_index, p.epoch) for p in pieces}
    )
    assert sorted(shard * 32 + slot for shard, slot, _ in slots) == list(
        range(len(slots))
    )
    assert {source for _, _, source in slots} == {0, 1}
    hot_per_shard = Counter(
        shard for shard, _, source in slots if source == 0 and shard < len(slots) // 32
    )
    assert pvariance(hot_per_shard.values()) == pytest.approx(32 * 0.5 * 0.5, rel=0.4)


def test_materialized_edge_cases_match_report(spark):
    docs = edge_case_documents(spark)
    mix = queries.plan_standard_mix(docs)
    report = build_mix_report(mix).collect()
    mixed_df = materialize_mix(docs, mix)
    assert_meets_default_targets(report)
    sizes = [
        (doc_id, len(split_words(text))) for doc_id, text in EDGE_CASE_TEXTS.items()
    ]
    assert sorted((row.doc_id, row.size) for row in report) == sorted(sizes)
    assert mixed_df.columns == docs.columns
    word_counts = Counter()
    for row in mixed_df.select("doc_id", "text").collect():
        assert row.text in EDGE_CASE_TEXTS[row.doc_id]
        word_counts[row.doc_id] += len(split_words(row.text))
    assert word_counts == Counter({row.doc_id: row.taken for row in report})


def test_long_document_is_split_into_aligned_blocks(spark):
    words = [f"w{i}" for i in range(200_000)]
    docs = make_source_documents(spark, [(1, "a", " ".join(words))])
    mix = plan_mix(
        docs, lit(1), MixSettings(volume=0.5, block_tokens=10, shard_blocks=16)
    )
    excerpts = [row.text.split() for row in materialize_mix(docs, mix).collect()]
    starts = [int(excerpt[0][1:]) for excerpt in excerpts]
    assert len(set(starts)) == len(starts) == 10_000
    assert all(
        start % 10 == 0 and excerpt == words[start : start + 10]
        for start, excerpt in zip(starts, excerpts)
    )


def test_volume_is_capped_by_max_epochs(spark):
    docs = make_source_documents(
        spark, [(1, "a", "x y z"), (2, "b", "x"), (3, "empty", None)]
    )
    report = build_mix_report(
        plan_mix(docs, lit(1), MixSettings(volume=10, max_epochs=2))
    )
    assert {row.doc_id: row.taken for row in report.collect()} == {1: 6, 2: 2, 3: 0}


def test_empty_input_returns_empty_mix(spark):
    docs = empty_documents(spark)
    mix = queries.plan_standard_mix(docs)
    assert build_mix_report(mix).collect() == materialize_mix(docs, mix).collect() == []
