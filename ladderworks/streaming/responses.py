"""Streaming jobs over API responses: the live ladders, and player records built by a stream-stream join."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from ladderworks.catalog import query
from ladderworks.functions.clock import seconds
from ladderworks.functions.players import is_success_status, tier_label
from ladderworks.operators.entries import filter_with_player_id
from ladderworks.operators.ranking import get_superseding_rows
from ladderworks.operators.responses import (
    RESPONSE_ORDER,
    explode_entries,
    parse_valid_lookups,
    filter_leagues,
    is_unreadable,
    parse_league_bodies,
)
from ladderworks.schemas import API_NAMES
from ladderworks.sources.keyed_table import KeyedTable
from ladderworks.sources.tables import read_output, read_table, stream_table
from ladderworks.sources.workspace import resolve_output_dir
from ladderworks.streaming.runner import (
    await_all,
    start_appends,
    start_foreach_batch,
    write_batch,
)

log = logging.getLogger(__name__)

_LIVE_ENTRIES_SCHEMA = (
    "ladder_id bigint, league string, entry_pos bigint, response_id bigint, puuid string, leaguePoints bigint, "
    "wins bigint, losses bigint, fetched_at timestamp_ntz"
)


def maintain_live_ladders(
    responses: DataFrame, runs: DataFrame, output: str
) -> DataFrame:
    """Maintain the entries of the latest valid response per ladder and league in `output/entries`.

    The table is the only state. An empty league is stored as a tombstone row with a null position, so that
    an older, late-arriving response cannot repopulate it. Unparseable bodies go to `output/unreadable`.
    """
    keys = ["ladder_id", "league"]
    table = KeyedTable(
        responses.sparkSession, f"{output}/entries", _LIVE_ENTRIES_SCHEMA, keys
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        unreadable = (
            batch.filter(is_unreadable())
            .drop("entries")
            .dropDuplicates(["response_id"])
        )
        if count := unreadable.count():
            log.warning("%d unreadable league bodies. See %s/unreadable", count, output)
            write_batch(unreadable, f"{output}/unreadable", batch_id)
        valid = (
            filter_leagues(batch)
            .filter(col("defect").isNull())
            .join(runs.select("run_id", "ladder_id"), "run_id")
        )
        # All rows of a league come from the same response, so the first row is enough to identify it.
        existing = table.read().filter(coalesce("entry_pos", lit(0)) == 0)
        entries = explode_entries(
            get_superseding_rows(valid, existing, keys, RESPONSE_ORDER), keep_empty=True
        )
        table.replace(entries.withColumnsRenamed(API_NAMES), batch_id)

    parsed = parse_league_bodies(responses.filter(is_success_status())).withColumn(
        "body", when(is_unreadable(), col("body"))
    )
    await_all(start_foreach_batch(parsed, output, "entries", process_batch))
    return table.read().filter(col("entry_pos").isNotNull()).drop("fetched_at")


def join_player_records(
    responses: DataFrame,
    lookups: DataFrame,
    output: str,
    within_seconds: int = 3 * 3600,
) -> DataFrame:
    """Join each entry to its run's valid lookups made up to `within_seconds` later, and append to `output/records`.

    There is no watermark, so either side may arrive arbitrarily late. The composite join key of run and player
    avoids skew from both large runs and frequently requested players. Responses are deduplicated before they are
    parsed, so the deduplication state holds one id per response rather than one per entry.
    """
    deduplicated = (
        responses.filter(is_success_status())
        .dropDuplicates(["response_id"])
        .withColumnRenamed("fetched_at", "listed_at")
    )
    entries = filter_with_player_id(
        explode_entries(parse_league_bodies(deduplicated))
    ).select(
        "response_id",
        "entry_pos",
        "run_id",
        tier_label().alias("tier"),
        "puuid",
        "league_points",
        "listed_at",
    )
    valid_lookups = parse_valid_lookups(lookups).select(
        "lookup_id", "run_id", "puuid", "summoner_name", "fetched_at"
    )
    in_time_range = col("fetched_at").between(
        col("listed_at"), col("listed_at") + seconds(within_seconds)
    )
    joined = entries.join(
        valid_lookups.dropDuplicates(["lookup_id"]), ["run_id", "puuid"]
    ).filter(in_time_range)
    records = joined.withColumnsRenamed(API_NAMES).select(
        "response_id",
        "entry_pos",
        "lookup_id",
        "run_id",
        "tier",
        "puuid",
        "summonerName",
        "leaguePoints",
    )
    await_all(start_appends(records, output, "records"))
    return read_output(responses.sparkSession, f"{output}/records", records.schema)


@query
def stream_live_ladder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Keep every ladder's current entries up to date as league responses land."""
    return maintain_live_ladders(
        stream_table(spark, data_dir, "league_responses"),
        read_table(spark, data_dir, "collection_runs"),
        resolve_output_dir(spark, output, "live-ladder"),
    )


@query
def stream_enrich_entries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join league responses and account lookups into player records as both arrive."""
    return join_player_records(
        stream_table(spark, data_dir, "league_responses"),
        stream_table(spark, data_dir, "account_responses"),
        resolve_output_dir(spark, output, "enrich"),
    )
