"""API quota analysis: rate limit breaches, throttling episodes, frequently requested IDs and lookup scheduling.

A single API key can account for a large share of all requests, so its timeline is processed in one-minute blocks.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
)

from ladderworks.catalog import query
from ladderworks.functions.clock import local_date, seconds, truncate_to_interval
from ladderworks.functions.players import (
    display_name,
    is_success_status,
    points_or_zero,
)
from ladderworks.operators.entries import filter_with_player_id
from ladderworks.operators.joins import filter_latest_snapshot_date
from ladderworks.operators.ranking import add_global_row_number
from ladderworks.operators.responses import LOOKUP_ORDER, deduplicate_lookups
from ladderworks.operators.running import (
    add_cumulative_columns,
    reverse_cumulative_min,
    cumulative_sum,
)
from ladderworks.rules import (
    LONG_QUOTA,
    LOOKUP_PAUSE_MS,
    SHORT_QUOTA,
    HTTP_TOO_MANY_REQUESTS,
    Quota,
)
from ladderworks.sources.tables import read_table

_BLOCK_SECONDS = 60
_SKETCH_GROUPS = 256


def audit_quotas(
    lookups_df: DataFrame,
    short_quota: Quota = SHORT_QUOTA,
    long_quota: Quota = LONG_QUOTA,
) -> DataFrame:
    """Compute the request count, and the peak load and breaches of each quota, per API key and day (Seoul time).

    Each request increments the load when it is sent and decrements it when it leaves the quota window, so
    the load is a cumulative sum. A sliding window would rescan the whole frame for every request.
    """
    request_counts_df = (
        deduplicate_lookups(lookups_df, "client_id", "status", "fetched_at")
        .groupBy("client_id", "fetched_at")
        .agg(
            count("*").alias("sent"),
            count_if(col("status") == HTTP_TOO_MANY_REQUESTS).alias("refused"),
        )
    )
    sent, zero = col("sent"), lit(0).cast("long")

    def build_event(delay_seconds: int, **deltas: Column) -> Column:
        fields = (
            deltas.get(name, zero).alias(name)
            for name in ("sent", "refused", "short", "long")
        )
        return struct(
            (col("fetched_at") + seconds(delay_seconds)).alias("instant"), *fields
        )

    events = array(
        build_event(0, sent=sent, refused=col("refused"), short=sent, long=sent),
        build_event(short_quota.seconds, short=-sent),
        build_event(long_quota.seconds, long=-sent),
    )
    # Ordering by `sent` applies expirations before new requests with the same timestamp.
    loads_df = add_cumulative_columns(
        request_counts_df.select("client_id", inline(events)),
        ["client_id"],
        ["instant", "sent"],
        truncate_to_interval("instant", _BLOCK_SECONDS),
        short_load=cumulative_sum(col("short")),
        long_load=cumulative_sum(col("long")),
    )
    daily_groups = loads_df.filter(sent > 0).groupBy(
        "client_id", local_date("instant").alias("request_date")
    )
    return daily_groups.agg(
        F.sum(sent).alias("requests"),
        F.max("short_load").alias(f"peak_{short_quota.seconds}s"),
        F.max("long_load").alias(f"peak_{long_quota.seconds}s"),
        F.sum(when(col("short_load") > short_quota.requests, sent).otherwise(0)).alias(
            "short_breaches"
        ),
        F.sum(when(col("long_load") > long_quota.requests, sent).otherwise(0)).alias(
            "long_breaches"
        ),
        F.sum("refused").alias("throttled"),
    )


def find_throttle_episodes(lookups_df: DataFrame) -> DataFrame:
    """Return each episode of consecutive HTTP 429 responses per API key, with the time of the key's next success."""
    is_throttled = col("status").eqNullSafe(HTTP_TOO_MANY_REQUESTS)
    # Gaps and islands: lookups in the same episode share the same running count of non-429 responses.
    timeline_df = add_cumulative_columns(
        deduplicate_lookups(lookups_df, "client_id", "puuid", "status", "fetched_at"),
        ["client_id"],
        LOOKUP_ORDER,
        truncate_to_interval("fetched_at", _BLOCK_SECONDS),
        episode=cumulative_sum((~is_throttled).cast("long")),
        recovered_at=reverse_cumulative_min(
            when(is_success_status(), col("fetched_at"))
        ),
    )
    episodes_df = (
        timeline_df.filter(is_throttled)
        .groupBy("client_id", "episode", "recovered_at")
        .agg(
            F.min(struct(*LOOKUP_ORDER)).alias("first"),
            F.max("fetched_at").alias("ended_at"),
            count("*").alias("lookups"),
            count_distinct("puuid").alias("players"),
        )
    )
    return episodes_df.select(
        col("first.lookup_id").alias("first_lookup_id"),
        "client_id",
        col("first.fetched_at").alias("started_at"),
        "ended_at",
        "lookups",
        "players",
        "recovered_at",
    )


def find_frequent_ids(lookups_df: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the IDs in at least `min_share` of all rows. False positives have at least half that share.

    A frequent-items sketch with M counters overcounts by at most 3.5/M of the rows and never undercounts;
    the size chosen here keeps the error below a third of `min_share`. Sketches are merged in two stages, so
    no task receives one from every input partition.
    """
    num_counters = math.ceil(12 / min_share)
    sketches_df = lookups_df.groupBy(spark_partition_id() % _SKETCH_GROUPS).agg(
        call_function("approx_top_k_accumulate", col("puuid"), lit(num_counters)).alias(
            "sketch"
        ),
        count("*").alias("rows"),
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(num_counters)
    )
    # Group by a constant so that empty input, which has no sketch to merge, produces no row.
    merged_df = sketches_df.groupBy(lit(True)).agg(
        merged_sketch.alias("sketch"), F.sum("rows").alias("total_lookups")
    )
    candidates = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(2 / min_share))
    )
    estimates_df = merged_df.select(inline(candidates), "total_lookups")
    frequent_df = estimates_df.filter(col("count") / col("total_lookups") >= min_share)
    return frequent_df.toDF("puuid", "lookups", "total_lookups")


def build_lookup_queue(
    entries_df: DataFrame,
    accounts_df: DataFrame,
    max_age_days: int = 7,
    pause_ms: int = LOOKUP_PAUSE_MS,
) -> DataFrame:
    """Queue the latest day's players whose name is missing or stale, highest points first, each with a start offset."""
    players_df = (
        filter_with_player_id(filter_latest_snapshot_date(entries_df))
        .groupBy("puuid", "snapshot_date")
        .agg(F.max(points_or_zero()).alias("league_points"))
    )
    reason = (
        when(col("fetched_at").isNull(), "unknown")
        .when(~is_success_status(), "failed")
        .when(display_name().isNull(), "incomplete")
        .when(
            col("fetched_at")
            < date_sub("snapshot_date", max_age_days).cast("timestamp_ntz"),
            "old",
        )
    )
    candidates_df = players_df.join(accounts_df, "puuid", "left").select(
        "puuid",
        reason.alias("reason"),
        "league_points",
        (-col("league_points")).alias("priority"),
    )
    queue_df = add_global_row_number(
        candidates_df.filter(col("reason").isNotNull()),
        ["priority", "puuid"],
        "queue_pos",
    )
    return queue_df.drop("priority").withColumn(
        "start_offset_ms", (col("queue_pos") - 1) * pause_ms
    )


@query
def rate_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each API key against the quotas of 20 requests per second and 100 per two minutes."""
    return audit_quotas(read_table(spark, data_dir, "account_responses"))


@query
def throttle_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which an API key received only HTTP 429 responses, and when it recovered."""
    return find_throttle_episodes(read_table(spark, data_dir, "account_responses"))


@query
def frequent_lookup_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the player IDs that consume a disproportionate share of the lookup quota."""
    return find_frequent_ids(read_table(spark, data_dir, "account_responses"))


@query
def plan_account_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the next queue of name lookups, rate-limited to stay within the quota."""
    return build_lookup_queue(
        read_table(spark, data_dir, "ladder_entries"),
        read_table(spark, data_dir, "accounts"),
    )
