"""Collection steps from raw responses to a stored snapshot, in pipeline order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from ladderworks.catalog import query
from ladderworks.functions import players
from ladderworks.functions.documents import to_json_record
from ladderworks.operators import entries, responses
from ladderworks.plans.daily.collect import collect_folder
from ladderworks.schemas import API_NAMES, ENTRY_KEY, PLAYER_SCHEMA, SNAPSHOT_KEY
from ladderworks.sources.partitioned_table import BY_DAY
from ladderworks.sources.snapshot_files import SnapshotStore, pack_snapshots
from ladderworks.sources.tables import read_table
from ladderworks.sources.workspace import resolve_output_dir

_ENTRY_FIELDS = ("puuid", "league_points", "rank", "wins", "losses")


def _entries(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return entries.deduplicate_entries(
        read_table(spark, data_dir, "ladder_entries"), *columns
    )


def _read_capped_entries(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return entries.cap_raw_entries(
        read_table(spark, data_dir, "ladder_entries"), *columns
    )


def _number_selected_entries(
    spark: SparkSession, data_dir: str, selected: DataFrame
) -> DataFrame:
    max_size = entries.max_snapshot_size(
        responses.filter_leagues(read_table(spark, data_dir, "ladder_entries"))
    )
    return entries.add_snapshot_positions(selected, SNAPSHOT_KEY, largest=max_size)


def _select_entries_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    selected = responses.filter_leagues(
        _read_capped_entries(spark, data_dir, *_ENTRY_FIELDS)
    )
    return entries.join_player_names(selected, read_table(spark, data_dir, "accounts"))


@query
def league_response_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest response for each run and collected league."""
    latest = responses.get_latest_league_responses(
        read_table(spark, data_dir, "league_responses")
    )
    return latest.select("run_id", "league", "status", "body")


@query
def ok_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's successfully fetched leagues. A failed league is skipped without affecting the others."""
    latest = responses.get_latest_league_responses(
        read_table(spark, data_dir, "league_responses")
    )
    return latest.filter(players.is_success_status()).select(
        "run_id", "league", "response_id", "fetched_at"
    )


@query
def union_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of all collected leagues, each tagged with its league."""
    return responses.filter_leagues(_entries(spark, data_dir, *_ENTRY_FIELDS))


@query
def default_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points used to rank each entry, flagging nulls that were defaulted to 0."""
    return _entries(spark, data_dir, "league_points").select(
        *ENTRY_KEY,
        players.points_or_zero().alias("leaguePoints"),
        col("league_points").isNull().alias("defaulted"),
    )


@query
def snapshot_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the entries within the cap in collection order, per ladder and day."""
    selected = responses.filter_leagues(
        _read_capped_entries(spark, data_dir, "league_points")
    )
    return _number_selected_entries(spark, data_dir, selected).select(
        *ENTRY_KEY, "snapshot_pos"
    )


@query
def require_player_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries within the cap that have the player ID required for an account lookup."""
    selected = _read_capped_entries(spark, data_dir, "puuid", "league_points")
    return entries.filter_with_player_id(selected).select(*ENTRY_KEY, "puuid")


@query
def account_response_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest account lookup for each run and player."""
    latest = responses.get_latest_lookups(
        read_table(spark, data_dir, "account_responses"), ["run_id", "puuid"]
    )
    return latest.select("run_id", "puuid", "status", "body")


@query
def json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the response body of every lookup. Missing or wrongly typed fields become null."""
    lookups = responses.deduplicate_lookups(
        read_table(spark, data_dir, "account_responses"), "status", "body"
    )
    parsed = responses.parse_account_bodies(lookups).withColumnsRenamed(API_NAMES)
    return parsed.select("lookup_id", "gameName", "tagLine", "defect")


@query
def ok_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game name and tag line for each run and player whose latest lookup succeeded."""
    latest = responses.get_latest_lookups(
        read_table(spark, data_dir, "account_responses"), ["run_id", "puuid"]
    )
    parsed = responses.parse_account_bodies(
        latest.filter(players.is_success_status())
    ).withColumnsRenamed(API_NAMES)
    return parsed.select("run_id", "puuid", "gameName", "tagLine")


@query
def display_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each stored account's display name from its game name and tag line, if both are non-empty."""
    accounts = read_table(spark, data_dir, "accounts")
    return accounts.select(
        "puuid", "game_name", "tag_line", players.display_name().alias("summonerName")
    )


@query
def require_full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored accounts with a successful lookup and both a game name and a tag line."""
    return entries.get_named_accounts(
        read_table(spark, data_dir, "accounts")
    ).withColumnsRenamed(API_NAMES)


@query
def tier_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published tier label and response count for each requested spelling of a league."""
    by_league = read_table(spark, data_dir, "league_responses").groupBy("league")
    response_counts = by_league.agg(count_distinct("response_id").alias("responses"))
    return response_counts.select(
        "league", players.tier_label().alias("tier"), "responses"
    )


@query
def player_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build snapshot records per ladder and day from the entries within the cap and the stored names."""
    return entries.to_player_records(
        _select_entries_with_names(spark, data_dir), *SNAPSHOT_KEY
    )


@query
def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each snapshot record to JSON, preserving nulls and non-ASCII names."""
    return player_records(spark, data_dir).select(
        *SNAPSHOT_KEY, to_json_record(*PLAYER_SCHEMA.names).alias("record")
    )


@query
def json_snapshot_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a gzipped JSON snapshot per ladder and day, partitioned by day, and read the records back."""
    numbered = _number_selected_entries(
        spark, data_dir, _select_entries_with_names(spark, data_dir)
    )
    records = entries.to_player_records(numbered, *SNAPSHOT_KEY, "snapshot_pos")
    path = f"{resolve_output_dir(spark, output, 'snapshots')}/snapshots"
    key_schema = records.select(*SNAPSHOT_KEY).schema
    store = SnapshotStore(
        spark,
        path,
        key_schema,
        SNAPSHOT_KEY,
        BY_DAY,
        rebalance=False,
        compression="gzip",
    )
    store.replace(pack_snapshots(records, SNAPSHOT_KEY))
    return store.players()


@query
def skip_empty_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run collection and report whether each run wrote a snapshot. Empty runs leave existing snapshots intact."""
    runs = read_table(spark, data_dir, "collection_runs")
    for count_col, run_records in zip(
        ("records", "stored_records"), collect_folder(spark, data_dir, output)
    ):
        # The counts have one row per run, so use a sort-merge join instead of broadcasting through the driver.
        counts = (
            run_records.groupBy("run_id").agg(count("*").alias(count_col)).hint("merge")
        )
        runs = runs.join(counts, "run_id", "left")
    runs = runs.fillna(0, ["records", "stored_records"])
    return runs.select(
        "run_id",
        "ladder_id",
        "records",
        (col("records") > 0).alias("written"),
        "stored_records",
    )
