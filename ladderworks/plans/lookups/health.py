"""Health reports for collection runs and name lookups, exposing failures that a successful task status can hide."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, struct, when

from ladderworks.catalog import query
from ladderworks.functions.clock import truncate_to_interval
from ladderworks.functions.players import is_success_status
from ladderworks.operators.ranking import last_row_per_key
from ladderworks.operators.responses import (
    LOOKUP_ORDER,
    RESPONSE_ORDER,
    deduplicate_lookups,
    parse_valid_lookups,
)
from ladderworks.operators.running import add_cumulative_columns, cumulative_max
from ladderworks.rules import LEAGUES, HTTP_NOT_FOUND, HTTP_OK, HTTP_TOO_MANY_REQUESTS
from ladderworks.sources.tables import read_table

_STATUS_CLASSES = (
    "ok",
    "throttled",
    "not_found",
    "server_error",
    "no_answer",
    "other_error",
)


def classify_runs(
    runs_df: DataFrame,
    league_responses_df: DataFrame,
    account_responses_df: DataFrame,
    leagues: Sequence[str] = LEAGUES,
) -> DataFrame:
    """Classify each run as `complete`, `partial` or `failed` from the latest status per league and player ID."""
    league_stats_df = (
        last_row_per_key(league_responses_df, ["run_id", "league"], RESPONSE_ORDER)
        .groupBy("run_id")
        .agg(
            count_if(col("league").isin(list(leagues)) & is_success_status()).alias(
                "leagues_ok"
            ),
            F.max("fetched_at").alias("last_league_at"),
        )
    )
    lookup_stats_df = (
        deduplicate_lookups(
            account_responses_df, "run_id", "puuid", "status", "fetched_at"
        )
        .groupBy("run_id", "puuid")
        .agg(
            count("*").alias("lookups"),
            F.max(struct(*LOOKUP_ORDER, "status")).alias("last"),
        )
        .groupBy("run_id")
        .agg(
            F.sum("lookups").alias("lookups"),
            count("*").alias("ids_asked"),
            count_if(~is_success_status("last.status")).alias("ids_failed"),
            F.max("last.fetched_at").alias("last_lookup_at"),
        )
    )
    count_cols = ["leagues_ok", "lookups", "ids_asked", "ids_failed"]
    leagues_ok = col("leagues_ok")
    ids_failed = col("ids_failed")
    outcome = (
        when((leagues_ok == 0) | (ids_failed == col("ids_asked")), "failed")
        .when((leagues_ok == len(leagues)) & (ids_failed == 0), "complete")
        .otherwise("partial")
    )
    finished_at = greatest("last_league_at", "last_lookup_at")
    run_stats_df = (
        runs_df.join(league_stats_df, "run_id", "left")
        .join(lookup_stats_df, "run_id", "left")
        .fillna(0, count_cols)
    )
    return run_stats_df.select(
        "run_id",
        "ladder_id",
        *count_cols,
        finished_at.alias("finished_at"),
        outcome.alias("outcome"),
    )


def count_hourly_errors(
    lookups_df: DataFrame, runs_df: DataFrame, ladders_df: DataFrame
) -> DataFrame:
    """Count lookups by status class per realm and UTC hour, pre-aggregating per run before the joins."""
    status = col("status")
    status_class = (
        when(status == HTTP_OK, "ok")
        .when(status == HTTP_TOO_MANY_REQUESTS, "throttled")
        .when(status == HTTP_NOT_FOUND, "not_found")
        .when(status.between(500, 599), "server_error")
        .when(status.isNull(), "no_answer")
        .otherwise("other_error")
    )
    run_counts_df = (
        deduplicate_lookups(lookups_df, "run_id", "status", "fetched_at")
        .groupBy(
            "run_id",
            truncate_to_interval("fetched_at", 3600).alias("hour_start"),
            status_class.alias("status_class"),
        )
        .count()
    )
    with_realm_df = run_counts_df.join(runs_df, "run_id", "left").join(
        ladders_df, "ladder_id", "left"
    )
    hourly_df = with_realm_df.groupBy("realm", "hour_start").agg(
        F.sum("count").alias("lookups"),
        *(
            F.sum(when(col("status_class") == c, col("count")).otherwise(0)).alias(c)
            for c in _STATUS_CLASSES
        ),
    )
    return hourly_df.withColumn(
        "failure_rate", (col("lookups") - col("ok")) / col("lookups")
    )


def get_last_known_names(lookups_df: DataFrame) -> DataFrame:
    """Return each failed lookup with the name from the player's latest valid lookup strictly before it, if any.

    Valid and failed lookups are unioned into one timeline per player, and the name is forward-filled.
    This stays linear even for a hot player ID, where a join on the ID would be quadratic.
    """
    name_struct = struct(*LOOKUP_ORDER, "summoner_name").alias("name")
    valid_df = parse_valid_lookups(lookups_df).select(
        "lookup_id", "run_id", "puuid", "fetched_at", name_struct
    )
    failed_df = lookups_df.filter(~is_success_status()).select(
        "lookup_id", "run_id", "puuid", "fetched_at"
    )
    events_df = valid_df.unionByName(failed_df, allowMissingColumns=True).distinct()
    # Failures sort first on timestamp ties, so they are not filled with a name fetched at the same time.
    filled_df = add_cumulative_columns(
        events_df.withColumn("is_good", col("name").isNotNull()),
        ["puuid"],
        ["fetched_at", "is_good"],
        truncate_to_interval("fetched_at", 60),
        known=cumulative_max(col("name")),
    )
    return filled_df.filter(~col("is_good")).select(
        "lookup_id",
        "run_id",
        "puuid",
        col("known.summoner_name").alias("summonerName"),
        col("known.fetched_at").alias("known_at"),
    )


@query
def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each collection run as complete, partial or failed."""
    return classify_runs(
        read_table(spark, data_dir, "collection_runs"),
        read_table(spark, data_dir, "league_responses"),
        read_table(spark, data_dir, "account_responses"),
    )


@query
def lookup_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly name lookup failure rates per realm, with counts by error type."""
    return count_hourly_errors(
        read_table(spark, data_dir, "account_responses"),
        read_table(spark, data_dir, "collection_runs"),
        read_table(spark, data_dir, "ladders"),
    )


@query
def recover_failed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each failed lookup with the last known name as of that time, so the player does not have to be dropped."""
    return get_last_known_names(read_table(spark, data_dir, "account_responses"))
