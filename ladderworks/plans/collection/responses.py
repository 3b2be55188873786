"""Parse landed API responses into typed tables and quarantine malformed responses."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from ladderworks.catalog import query
from ladderworks.functions.players import is_success_status
from ladderworks.operators.responses import (
    deduplicate_lookups,
    explode_entries,
    filter_leagues,
    is_unreadable,
    get_latest_lookups,
    parse_account_bodies,
    parse_league_bodies,
)
from ladderworks.rules import LEAGUES
from ladderworks.schemas import API_NAMES, ENTRY_SCHEMA
from ladderworks.sources.sinks import overwrite_parquet, write_problems
from ladderworks.sources.tables import read_table
from ladderworks.sources.workspace import resolve_output_dir

log = logging.getLogger(__name__)


def write_entries(
    responses_df: DataFrame, path: str, leagues: Sequence[str] = LEAGUES
) -> DataFrame:
    """Overwrite the table at `path` with the entries of every successful response, including retries.

    Unreadable bodies produce no entries. They are counted in the same pass, and the count is logged.
    """
    successful_df = (
        filter_leagues(responses_df, leagues)
        .filter(is_success_status())
        .drop("fetched_at", "landed_at")
        .distinct()
    )
    observation = Observation()
    entries_df = (
        explode_entries(parse_league_bodies(successful_df), keep_empty=True)
        .observe(observation, count_if(is_unreadable()).alias("unreadable"))
        .filter(col("entry_pos").isNotNull())
        .withColumnsRenamed(API_NAMES)
    )
    written_df = overwrite_parquet(
        entries_df.select(
            "response_id", "entry_pos", "run_id", "league", *ENTRY_SCHEMA.names
        ),
        path,
    )
    unreadable_count = observation.get.get("unreadable", 0)
    log.log(
        logging.WARNING if unreadable_count else logging.INFO,
        "%d league bodies were unreadable.",
        unreadable_count,
    )
    return written_df


def get_current_accounts(lookups_df: DataFrame) -> DataFrame:
    """Return each player's latest parsed lookup and `attempts` count. The name is null if that lookup failed."""
    attempts_df = (
        deduplicate_lookups(lookups_df, "puuid")
        .groupBy("puuid")
        .agg(count("*").alias("attempts"))
    )
    accounts_df = parse_account_bodies(
        get_latest_lookups(lookups_df)
    ).withColumnsRenamed(API_NAMES)
    return accounts_df.join(attempts_df, "puuid").select(
        "puuid",
        "status",
        "gameName",
        "tagLine",
        "summonerName",
        "fetched_at",
        "attempts",
    )


def find_malformed_responses(
    league_responses_df: DataFrame, account_responses_df: DataFrame
) -> DataFrame:
    """Return HTTP 200 responses with a malformed body. `fatal` flags those that would abort a collection run.

    Deduplication runs last so that only the few malformed bodies are shuffled.
    """

    def select_malformed(parsed_df: DataFrame, source: str, id_col: str) -> DataFrame:
        return parsed_df.filter(col("defect").isNotNull()).select(
            lit(source).alias("source"),
            col(id_col).alias("source_id"),
            "run_id",
            col("defect").alias("reason"),
            is_unreadable().alias("fatal"),
            "body",
        )

    leagues_df = select_malformed(
        parse_league_bodies(league_responses_df.filter(is_success_status())),
        "league",
        "response_id",
    )
    accounts_df = select_malformed(
        parse_account_bodies(account_responses_df.filter(is_success_status())),
        "account",
        "lookup_id",
    )
    return leagues_df.unionByName(accounts_df).distinct()


@query
def flatten_entries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten all league responses into a typed table of entries, each with its league and position."""
    responses_df = read_table(spark, data_dir, "league_responses")
    return write_entries(
        responses_df, f"{resolve_output_dir(spark, output, 'flatten')}/entries"
    )


@query
def latest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate name lookups, including retries, to the latest parsed row per player."""
    return get_current_accounts(read_table(spark, data_dir, "account_responses"))


@query
def quarantine_bad_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine responses that have a success status but are malformed, along with their raw bodies."""
    malformed_df = find_malformed_responses(
        read_table(spark, data_dir, "league_responses"),
        read_table(spark, data_dir, "account_responses"),
    )
    path = f"{resolve_output_dir(spark, output, 'responses')}/quarantine"
    return write_problems(malformed_df, path, "reason", "Unusable responses").drop(
        "body"
    )
