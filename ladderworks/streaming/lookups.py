"""Streaming jobs over account lookups: the account directory, quota alerts and collector sessions.

No watermark is set, because lookups may arrive out of order and none may be dropped.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when, window

from ladderworks.catalog import query
from ladderworks.functions.clock import seconds, truncate_to_interval
from ladderworks.functions.players import is_success_status
from ladderworks.operators.responses import LOOKUP_ORDER, parse_account_bodies
from ladderworks.rules import LONG_QUOTA, HTTP_TOO_MANY_REQUESTS, Quota
from ladderworks.sources.keyed_table import KeyedTable
from ladderworks.sources.tables import stream_table
from ladderworks.sources.workspace import resolve_output_dir
from ladderworks.streaming.runner import (
    await_all,
    start_appends,
    start_foreach_batch,
    start_upserts,
)

_SESSIONS_SCHEMA = "client_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, lookups bigint, failures bigint"


def maintain_account_directory(lookups: DataFrame, output: str) -> DataFrame:
    """Upsert each player's latest valid name and latest status into `output/directory`.

    Both are max aggregates in fetch order, so no deduplication state is needed and a failure never erases a name.
    """
    valid_name = when(
        col("summoner_name").isNotNull(), struct(*LOOKUP_ORDER, "summoner_name")
    )
    latest = (
        parse_account_bodies(lookups)
        .groupBy("puuid")
        .agg(
            F.max(valid_name).alias("named"),
            F.max(struct(*LOOKUP_ORDER, "status")).alias("last"),
        )
    )
    directory = latest.select(
        "puuid",
        col("named.summoner_name").alias("summonerName"),
        col("named.fetched_at").alias("named_at"),
        col("last.status").alias("last_status"),
        col("last.fetched_at").alias("last_fetched_at"),
    )
    table = KeyedTable(
        lookups.sparkSession, f"{output}/directory", directory.schema, ["puuid"]
    )
    await_all(start_upserts(directory, output, "directory", table))
    return table.read()


def raise_throttle_alerts(
    lookups: DataFrame,
    output: str,
    quota: Quota = LONG_QUOTA,
    min_throttled: int = 5,
    late_seconds: int = 3600,
) -> DataFrame:
    """Upsert into `output/alerts` the sliding windows in which an API key is over quota or throttled.

    Windows slide by one minute. An alert is raised as soon as its window crosses a threshold, and updated
    afterwards. Lookups that took more than `late_seconds` to land are too late to alert on and go to `output/late`.
    """
    is_late = col("landed_at") > col("fetched_at") + seconds(late_seconds)
    on_time_lookups = lookups.filter(~is_late).select(
        "lookup_id", "client_id", "status", "fetched_at"
    )
    window_counts = (
        on_time_lookups.dropDuplicates(["lookup_id"])
        .groupBy(
            "client_id", window("fetched_at", f"{quota.seconds} seconds", "1 minute")
        )
        .agg(
            count("*").alias("requests"),
            count_if(col("status") == HTTP_TOO_MANY_REQUESTS).alias("throttled"),
        )
    )
    alerts = window_counts.select(
        "client_id",
        col("window.start").alias("window_start"),
        "requests",
        "throttled",
        (col("requests") > quota.requests).alias("over_quota"),
    ).filter(col("over_quota") | (col("throttled") >= min_throttled))
    table = KeyedTable(
        lookups.sparkSession,
        f"{output}/alerts",
        alerts.schema,
        ["client_id", "window_start"],
    )
    await_all(
        start_upserts(alerts, output, "alerts", table),
        start_appends(
            lookups.filter(is_late).dropDuplicates(["lookup_id"]), output, "late"
        ),
    )
    return table.read()


def maintain_collector_sessions(
    lookups: DataFrame, output: str, gap_seconds: int = 300
) -> DataFrame:
    """Sessionize each API key's lookups into `output/sessions`, splitting on gaps longer than `gap_seconds`.

    New lookups are pre-aggregated into time buckets of `gap_seconds`. Each bucket falls within one session, and
    there are at most a few hundred per key per day regardless of traffic. The buckets are merged with the key's
    stored sessions, so a late lookup can merge two sessions and earlier lookups are never reread.
    """
    sessions = KeyedTable(
        lookups.sparkSession, f"{output}/sessions", _SESSIONS_SCHEMA, ["client_id"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        buckets = batch.groupBy(
            "client_id", truncate_to_interval("fetched_at", gap_seconds).alias("slot")
        ).agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            count("*").alias("lookups"),
            count_if(~is_success_status()).alias("failures"),
        )
        intervals = sessions.read_keys(batch).unionByName(buckets.drop("slot"))
        sessions.replace(_sessionize(intervals, gap_seconds), batch_id)

    deduplicated = lookups.select(
        "lookup_id", "client_id", "status", "fetched_at"
    ).dropDuplicates(["lookup_id"])
    await_all(start_foreach_batch(deduplicated, output, "sessions", process_batch))
    return sessions.read()


def _sessionize(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    client_window = Window.partitionBy("client_id").orderBy("started_at", "ended_at")
    previous_max_end = F.max("ended_at").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_pause", col("started_at") > previous_max_end + seconds(gap_seconds)
        )
        .withColumn("session", count_if("after_pause").over(client_window))
        .groupBy("client_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("lookups").alias("lookups"),
            F.sum("failures").alias("failures"),
        )
    )


@query
def stream_account_directory(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a live directory of each player's latest valid name."""
    lookups = stream_table(spark, data_dir, "account_responses")
    return maintain_account_directory(
        lookups, resolve_output_dir(spark, output, "directory")
    )


@query
def stream_throttle_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Raise alerts while an API key is over its two-minute quota or is being throttled."""
    lookups = stream_table(spark, data_dir, "account_responses")
    return raise_throttle_alerts(lookups, resolve_output_dir(spark, output, "alerts"))


@query
def stream_collector_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group each API key's lookups into sessions of activity as they stream in."""
    lookups = stream_table(spark, data_dir, "account_responses")
    return maintain_collector_sessions(
        lookups, resolve_output_dir(spark, output, "sessions")
    )
