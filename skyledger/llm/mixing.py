"""Weighted mixing of data sources, implemented with built-in Spark functions only.

1. Each source's documents are concatenated in pseudorandom order and split into fixed-length blocks.
2. Each output shard samples how many of its slots go to each source. The counts are multinomial, conditioned on each
   source's total, so shards vary like random samples while the overall mix meets its token targets exactly.
3. A source's n-th slot overall is assigned a block by applying a pseudorandom permutation to n. Each pass over a source
   (an *epoch*) has its own permutation, so blocks are sampled without replacement within an epoch.
4. Slots and blocks are joined by index.

Only IDs and numeric metadata are shuffled until ``materialize_mix``. Results are deterministic for a given seed and
input, regardless of partitioning.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    create_map,
    exists,
    explode,
    explode_outer,
    expr,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from skyledger.llm.corpus import evaluate_once, deduplicate_by_doc_id, with_start_offset
from skyledger.llm.words import SPACE, WORD, word_count
from skyledger.session import materialize, get_shuffle_partitions

# The sources table is ranked in a single partition and broadcast, so inputs with more sources are rejected.
MAX_SOURCES = 200_000
SHUFFLE_ROUNDS = 48
SLOTS_PER_ROW = 4096
SOURCE_ORDER = "source ASC NULLS LAST"


@dataclass(frozen=True)
class MixSettings:
    """Mix settings. The token budget is ``volume`` times the corpus size, with at most ``max_epochs`` passes per source."""

    volume: float = 1.0
    max_epochs: float = 4.0
    block_tokens: int = 2048
    shard_blocks: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The assignment of document tokens to output shards.

    * ``sources``: ``source``, ``source_index``, ``source_size``, ``weight`` and ``target``.
    * ``sizes``: ``doc_id``, ``source_index`` and ``size`` of every document.
    * ``pieces``: the shard contents. Each row places ``tokens`` tokens of ``doc_id``, starting at ``doc_offset``,
      at position ``slot_offset`` in ``slot`` of ``shard``, as part of the source's ``epoch``.
    """

    sources: DataFrame
    sizes: DataFrame
    pieces: DataFrame


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Build a weight column for ``plan_mix`` from a mapping. Unlisted and null sources get the ``default`` weight."""
    weight_map = create_map(
        *map(
            lit,
            chain.from_iterable(
                (name, float(value)) for name, value in weights.items()
            ),
        )
    )
    return coalesce(
        try_element_at(weight_map.cast("map<string, double>"), col("source")),
        lit(default),
    )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    settings: MixSettings = MixSettings(),
    count_tokens: Callable[[Column], Column] = word_count,
) -> MixPlan:
    """Assign token ranges from ``docs`` (``doc_id``, ``source``, ``text``) to shard slots.

    ``weight`` is an expression over ``source``, ``source_index`` (zero-based, in code point order, nulls last) and
    ``source_size``; ``F.pow("source_size", 0.7)`` gives temperature sampling. Any allocation above a source's cap is
    redistributed to the others by weight. Tokens are words unless a custom ``count_tokens`` is provided.

    A null source is treated as a separate source. Null and empty texts have size 0 and are excluded from shards; long
    texts span as many blocks as needed. IDs are handled as in ``deduplicate_by_doc_id``; other columns are ignored.
    """
    size = coalesce(count_tokens(col("text")), lit(0)).cast("long").alias("size")
    sizes = materialize(deduplicate_by_doc_id(docs).select("doc_id", "source", size))
    sources = _compute_source_targets(sizes, weight, settings)
    source_lookup = broadcast(
        sources.select(col("source").alias("name"), "source_index")
    )
    sizes = sizes.join(source_lookup, col("source").eqNullSafe(col("name"))).select(
        "doc_id", "source_index", "size"
    )
    slots = _slots(_allocate_shard_slots(sources, settings), sources, settings)
    pieces = slots.join(
        _split_into_blocks(sizes, sources, settings), ["source_index", "block"]
    ).filter("slot_offset < length")
    tokens = least("tokens", col("length") - col("slot_offset")).alias("tokens")
    return MixPlan(
        sources.select("source", "source_index", "source_size", "weight", "target"),
        sizes,
        pieces.select(
            "shard",
            "slot",
            "slot_offset",
            "source_index",
            "epoch",
            "doc_id",
            "doc_offset",
            tokens,
        ),
    )


def build_mix_report(plan: MixPlan) -> DataFrame:
    """Return each document's ``size``, its source's ``source_size`` and ``target``, and its sampled tokens (``taken``)."""
    sampled_tokens = plan.pieces.groupBy("doc_id").agg(F.sum("tokens").alias("taken"))
    report = plan.sizes.join(sampled_tokens, "doc_id", "left").join(
        broadcast(plan.sources), "source_index"
    )
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    ).fillna(0, "taken")


def materialize_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Build the mixed dataset with the same columns as ``docs``. The plan must use words as tokens.

    A document is emitted once, unchanged, for each epoch that samples it in full. If an epoch samples only some of its
    blocks, one row is emitted per sampled block, with the text sliced to that block's words.
    """
    by_doc_epoch = plan.pieces.join(plan.sizes.drop("source_index"), "doc_id").groupBy(
        "doc_id", "epoch"
    )
    is_full_doc = F.sum("tokens") == F.max("size")
    spans = when(is_full_doc, array(lit(None))).otherwise(
        collect_list(struct("doc_offset", "tokens"))
    )
    doc_spans = (
        by_doc_epoch.agg(spans.alias("cuts"))
        .groupBy("doc_id")
        .agg(flatten(collect_list("cuts")).alias("cuts"))
    )
    rows = (
        deduplicate_by_doc_id(docs)
        .select("doc_id", struct("*").alias("row"))
        .join(doc_spans, "doc_id")
    )
    words = when(
        exists("cuts", isnotnull),
        regexp_extract_all("row.text", lit(f"{WORD}{SPACE}*"), 0),
    )

    def extract_span(words: Column, span: Column) -> Column:
        return coalesce(
            array_join(F.slice(words, span["doc_offset"] + 1, span["tokens"]), ""),
            "row.text",
        )

    # Slice the text before exploding to avoid copying a long document in full for each of its blocks.
    texts = evaluate_once(
        words, lambda words: transform("cuts", lambda span: extract_span(words, span))
    )
    rows = rows.select(
        col("row").withField("text", lit("")).alias("rest"), texts.alias("texts")
    )
    rows = rows.select("rest", explode_outer("texts").alias("text"))
    return rows.select(col("rest").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of ``0 .. count - 1`` determined by ``key``.

    The swap-or-not shuffle (Hoang, Morris and Rogaway, 2012) works for any count and needs no lookup table or sort.
    """

    def swap_or_not(position: Column, round_num: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_num), count) - position, count)
        return when(
            xxhash64(key, round_num, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _compute_source_targets(
    sizes: DataFrame, weight: Column, settings: MixSettings
) -> DataFrame:
    """Return one row per source with its token target and its range of tickets (one global index per slot to fill)."""
    totals = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    if totals.count() > MAX_SOURCES:
        raise ValueError(
            f"A mix takes at most {MAX_SOURCES} sources; group them into fewer."
        )
    ranked = totals.withColumn(
        "source_index", expr(f"row_number() OVER (ORDER BY {SOURCE_ORDER}) - 1")
    )
    weighted = ranked.withColumns(
        {
            "weight": greatest(weight.cast("double"), lit(0.0)),
            "cap": col("source_size") * settings.max_epochs,
        }
    )

    # Water-filling: sources reach their caps in order of cap / weight. Assuming only the preceding sources are capped
    # gives a lower bound on the level (tokens per unit weight), and the bound is exact for the first uncapped source.
    cap_window = Window.orderBy(
        try_divide("cap", "weight").asc_nulls_last(), "source_index"
    )
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_tokens = coalesce(
        F.sum("cap").over(cap_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0.0),
    )
    remaining_tokens = (
        settings.volume * F.sum("source_size").over(full_window) - capped_tokens
    )
    level = try_divide(
        remaining_tokens,
        F.sum("weight").over(cap_window.rowsBetween(0, Window.unboundedFollowing)),
    )
    allocation = coalesce(F.max("level").over(full_window), lit(0.0)) * col("weight")
    targets = weighted.withColumn("level", level).withColumn(
        "target", least(allocation, "cap").cast("double")
    )

    block_size = settings.block_tokens
    blocks_expr = f"(source_size + {block_size - 1}) DIV {block_size} AS blocks"
    quotas = targets.selectExpr("*", "bigint(round(target)) AS goal", blocks_expr)
    slot_count_expr = f"IF(goal = 0, 0, goal DIV source_size * blocks + (goal % source_size + {block_size - 1}) DIV {block_size})"
    quotas = quotas.withColumn("tickets", expr(slot_count_expr))
    return materialize(
        quotas.withColumns(
            {
                "source_start": expr(
                    f"sum(source_size) OVER (ORDER BY {SOURCE_ORDER}) - source_size"
                ),
                "first_ticket": expr(
                    f"sum(tickets) OVER (ORDER BY {SOURCE_ORDER}) - tickets"
                ),
                "all_tickets": expr("sum(tickets) OVER ()"),
            }
        )
    )


def _split_into_blocks(
    sizes: DataFrame, sources: DataFrame, settings: MixSettings
) -> DataFrame:
    """Split documents at their source's block boundaries, returning one row per (document, block) pair."""
    shuffled = sizes.filter("size > 0").withColumn(
        "lot", xxhash64(lit(settings.seed), "doc_id")
    )
    packed = with_start_offset(shuffled, "size", "source_index", "lot", "doc_id")
    packed = packed.join(
        broadcast(sources.select("source_index", "source_start")), "source_index"
    )
    packed = packed.withColumn("start", col("start") - col("source_start"))
    block_size = settings.block_tokens
    doc_blocks = packed.selectExpr(
        "*",
        f"explode(sequence(start DIV {block_size}, (start + size - 1) DIV {block_size})) AS block",
    )
    return doc_blocks.selectExpr(
        "source_index",
        "block",
        "doc_id",
        f"greatest(block * {block_size} - start, 0) AS doc_offset",
        f"greatest(start - block * {block_size}, 0) AS slot_offset",
        f"least(start + size, (block + 1) * {block_size}) - greatest(start, block * {block_size}) AS tokens",
    )


def _allocate_shard_slots(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Count the slots per shard and source by permuting all slot indices and splitting them into shard-sized ranges."""
    batches = sources.filter("tickets > 0").selectExpr(
        "source_index",
        "first_ticket + tickets - 1 AS last_ticket",
        "all_tickets",
        f"explode(sequence(first_ticket, first_ticket + tickets - 1, {SLOTS_PER_ROW})) AS bundle",
    )
    slot_indices = batches.repartition(
        get_shuffle_partitions(sources.sparkSession), "bundle"
    ).withColumn(
        "ticket",
        expr(
            f"explode(sequence(bundle, least(bundle + {SLOTS_PER_ROW - 1}, last_ticket)))"
        ),
    )
    permuted = slot_indices.withColumn(
        "place", permute_index(col("ticket"), col("all_tickets"), lit(settings.seed))
    )
    return permuted.groupBy(
        expr(f"place DIV {settings.shard_blocks}").alias("shard"), "source_index"
    ).count()


def _slots(
    slot_counts: DataFrame, sources: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return one row per slot with its assigned block and ``length``, which is truncated only to meet a token target.

    A source's final partial block stays last in every epoch, so a slot's token offset can be derived from its index.
    Draws are numbered globally across sources, like tickets, so no single task processes all of a source's shards.
    """
    seed = lit(settings.seed)
    block_size = settings.block_tokens
    slot_ranges = with_start_offset(
        materialize(slot_counts), "count", "source_index", "shard"
    )
    quotas = broadcast(
        sources.select("source_index", "source_size", "goal", "blocks", "first_ticket")
    )
    slots = slot_ranges.repartition(
        get_shuffle_partitions(slot_counts.sparkSession), "shard"
    ).join(quotas, "source_index")
    first_draw = col("start") - col("first_ticket")
    slots = slots.withColumn(
        "draw", explode(sequence(first_draw, first_draw + col("count") - 1))
    )
    slots = slots.selectExpr(
        "*",
        "draw DIV blocks AS epoch",
        "draw % blocks AS turn",
        f"source_size DIV {block_size} AS full",
    )
    permuted_block = permute_index(
        col("turn"), col("full"), xxhash64(seed, "source_index", "epoch")
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(seed, "source_index", "draw"), "source_index", "draw"
    )
    return slots.select(
        "shard",
        (row_number().over(shard_window) - 1).alias("slot"),
        "source_index",
        "epoch",
        when(col("turn") < col("full"), permuted_block)
        .otherwise(col("turn"))
        .alias("block"),
        expr(
            f"least(goal - epoch * source_size - turn * {block_size}, {block_size})"
        ).alias("length"),
    )
