"""Incremental updates to ``live.weather_alerts`` from streaming readings."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    exists,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from skyledger.operators.alerts import (
    ALERT_KEYS,
    EPISODE_GAP,
    build_alert_episodes,
    find_alert_triggers,
)
from skyledger.operators.joins import broadcast_or_salted_join
from skyledger.schemas import ALERTS
from skyledger.session import materialize
from skyledger.sources.days import Days
from skyledger.sources.store import Store
from skyledger.sources.table import ChangeSet


def update_alerts(store: Store, change: ChangeSet, as_of: datetime) -> None:
    """Open, extend, merge and split alert episodes. Used as a change listener for ``stream_readings``.

    For each site, type and day, the time span of changed triggers is extended to cover overlapping or adjacent stored
    episodes. Only the days in those spans are reread, so a reading that is weeks late costs little more than a new one.
    """
    alerts = store.table(ALERTS)
    changed = find_alert_triggers(change.rows).groupBy(
        *ALERT_KEYS, to_date("dt").alias("date")
    )
    changed = changed.agg(F.min("dt").alias("since"), F.max("dt").alias("until"))
    spans = _extend_spans(
        changed, alerts.read(Days.between(change.days.with_neighbours().first))
    )
    spans = materialize(
        spans.groupBy(*ALERT_KEYS).agg(
            collect_set(struct("since", "until")).alias("spans")
        )
    )
    span_dates = explode(sequence(to_date("since"), to_date("until")))
    if not (days := Days.found_in(spans.select(inline("spans")), span_dates)):
        return
    triggers = broadcast_or_salted_join(
        find_alert_triggers(change.after.read(days)),
        spans,
        ALERT_KEYS,
        spread_by=["dt"],
    )
    episodes = build_alert_episodes(triggers.filter(_in_any_span("dt")))

    def merge_episodes(existing_df: DataFrame) -> DataFrame:
        unaffected_df = existing_df.join(spans, ALERT_KEYS, "left").filter(
            isnull("spans") | ~_in_any_span("ended_at")
        )
        return unaffected_df.select(existing_df.columns).unionByName(episodes)

    alerts.rewrite(days, merge_episodes)


def _in_any_span(timestamp_col: str) -> Column:
    return exists(
        "spans", lambda span: col(timestamp_col).between(span.since, span.until)
    )


def _extend_spans(spans: DataFrame, episodes: DataFrame) -> DataFrame:
    gap = lit(EPISODE_GAP)
    is_within_gap = (col("ended_at") >= col("since") - gap) & (
        col("started_at") <= col("until") + gap
    )
    return (
        spans.join(episodes, ALERT_KEYS, "left")
        .groupBy(*ALERT_KEYS, "date")
        .agg(
            F.min(least("since", when(is_within_gap, col("started_at")))).alias(
                "since"
            ),
            F.max(greatest("until", when(is_within_gap, col("ended_at")))).alias(
                "until"
            ),
        )
    )
