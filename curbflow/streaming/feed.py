"""Streaming queries on the at-least-once trip feed: an exactly-once log and a daily close."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbflow.functions.dates import DAY_SECONDS, date_from_epoch, year_month
from curbflow.functions.parsing import epoch_second
from curbflow.maintenance.compaction import append_with_compaction
from curbflow.maintenance.message_log import (
    read_logged_messages,
    filter_new_messages,
    stage_messages,
)
from curbflow.operators.conform import with_typed
from curbflow.operators.lineage import checkpoint
from curbflow.sources.store import Store, Table
from curbflow.streaming.sinks import merge_increments, start_store_sink

_SEEN_MESSAGES = Table("seen_messages", partition_by=("sent_week",))
_DAILY_CLOSE = Table("daily_close", partition_by=("year_month",))
_QUARANTINE = Table("set_aside")


def _deduplicate_messages(store: Store, batch_df: DataFrame) -> DataFrame:
    """Deduplicate messages within and across batches, and record the new message IDs as seen."""
    week = F.expr(f"int(unix_seconds(sent_at) DIV {7 * DAY_SECONDS})")
    messages = batch_df.distinct().withColumn("sent_week", week)
    deduped = checkpoint(messages, weeks=_SEEN_MESSAGES.touched_partitions())
    if store.has(_SEEN_MESSAGES):
        seen_ids = store.read(_SEEN_MESSAGES, deduped.metrics["weeks"])
        deduped = checkpoint(filter_new_messages(deduped, seen_ids))
    new_ids = deduped.rows.select("message_id", "sent_week")
    append_with_compaction(
        store, _SEEN_MESSAGES, new_ids.hint("rebalance", "sent_week")
    )
    return deduped.rows


def start_message_log(
    feed: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Append each message to a log exactly once. Corrections and voids are logged, not applied."""
    return start_store_sink(feed, path, stage_messages, interval)


def read_message_log(spark: SparkSession, path: str) -> DataFrame:
    """Read all logged messages, unmodified."""
    return read_logged_messages(Store(spark, path))


def start_daily_close(
    feed: DataFrame, path: str, interval: str | None = None, grace_days: int = 1
) -> StreamingQuery:
    """Maintain daily metrics from ``add`` messages sent within the grace period.

    Late and undated messages are quarantined. Lateness is based on ``sent_at`` rather than arrival
    time, so replays produce the same results.
    """
    delay = F.datediff(
        date_from_epoch(F.unix_seconds("sent_at")),
        date_from_epoch(epoch_second("date")),
    )
    status = F.when(delay <= grace_days, "on_time").when(delay > grace_days, "late")
    labeled = feed.filter("change_type = 'add'").withColumn(
        "verdict", status.otherwise("undated")
    )

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        deduped = _deduplicate_messages(store, batch_df)
        append_with_compaction(
            store, _QUARANTINE, deduped.filter("verdict != 'on_time'").drop("sent_week")
        )
        increments = (
            with_typed(
                deduped.filter("verdict != 'undated'"), "date", "request_to_pickup"
            )
            .groupBy("date")
            .agg(
                year_month("date").alias("year_month"),
                F.expr("count_if(verdict = 'on_time') AS on_time_count"),
                F.expr("count_if(verdict = 'late') AS late_count"),
                F.expr(
                    "sum(request_to_pickup) FILTER (WHERE verdict = 'on_time') AS wait_sum"
                ),
                F.expr(
                    "count(request_to_pickup) FILTER (WHERE verdict = 'on_time') AS wait_count"
                ),
            )
        )
        mean_wait = F.try_divide("wait_sum", "wait_count")
        merge_increments(
            store, _DAILY_CLOSE, increments, ["date"], average_waiting_time=mean_wait
        )

    return start_store_sink(labeled, path, process_batch, interval)


def read_daily_close(spark: SparkSession, path: str) -> DataFrame:
    """Read daily on-time and late message counts, with the mean wait for on-time messages."""
    daily_df = Store(spark, path).read(_DAILY_CLOSE)
    return daily_df.select(
        "date", "on_time_count", "late_count", "average_waiting_time"
    )


def read_quarantined_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read the deduplicated ``add`` messages whose ``verdict`` is ``late`` or ``undated``."""
    return Store(spark, path).read(_QUARANTINE)
