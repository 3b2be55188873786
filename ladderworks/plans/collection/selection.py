"""Select snapshot entries by applying the cap and the name lookup, and report the entries each step drops."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    row_number,
    when,
)

from ladderworks.catalog import query
from ladderworks.functions.players import display_name, is_non_empty, is_success_status
from ladderworks.operators.entries import (
    join_player_names,
    cap_raw_entries,
    deduplicate_entries,
    to_player_records,
    split_and_cap_leagues,
    filter_with_player_id,
)
from ladderworks.operators.ranking import add_row_number_by_position
from ladderworks.rules import CAPS
from ladderworks.schemas import ENTRY_KEY, SNAPSHOT_KEY
from ladderworks.sources.layouts import get_directory_bucket_count, read_directory
from ladderworks.sources.tables import read_table

_LEAGUE_KEY = [*SNAPSHOT_KEY, "league"]
_OUTCOMES = ("missing_key", "lookup_failed", "incomplete_name", "kept")

# Maximum number of hot players whose names are broadcast.
_MAX_HOT_PLAYERS = 1000


def cap_and_number_entries(
    entries_df: DataFrame, caps: Mapping[str, int] = CAPS
) -> DataFrame:
    """Apply the league caps and add `league_pos`, the row number within each league in collection order."""
    uncapped_df, *capped_dfs = split_and_cap_leagues(
        entries_df.select(*ENTRY_KEY, "puuid", "league_points"),
        caps=caps,
        distinct=True,
    )
    numbered_df = add_row_number_by_position(
        uncapped_df, _LEAGUE_KEY, ["sort_pos"], "league_pos"
    )
    # Capped leagues are small and already co-located, so a plain window is sufficient.
    position = row_number().over(Window.partitionBy(_LEAGUE_KEY).orderBy("sort_pos"))
    for league_df in capped_dfs:
        numbered_df = numbered_df.unionByName(
            league_df.withColumn("league_pos", position)
        )
    return numbered_df.select(*ENTRY_KEY, "league_pos", "puuid", "league_points")


def build_player_records(
    entries_df: DataFrame, accounts_df: DataFrame, num_buckets: int = 0
) -> DataFrame:
    """Build a player record for every entry whose player has a complete name in the directory. No cap is applied.

    If the directory is bucketed into `num_buckets`, only the entries are shuffled, and deduplication reuses that
    shuffle. Spark cannot split skewed keys in a bucketed join, so the few players who may have more entries than
    an average bucket are detected first, in one shuffle-free pass, and handled with a broadcast join.
    """
    keyed_df = filter_with_player_id(entries_df).select(
        *ENTRY_KEY, "puuid", "league_points", "rank", "wins", "losses"
    )
    if not num_buckets:
        return to_player_records(
            join_player_names(keyed_df.distinct(), accounts_df), *ENTRY_KEY
        )
    is_hot = col("puuid").isin(
        keyed_df.freqItems(["puuid"], 1 / min(num_buckets, _MAX_HOT_PLAYERS)).first()[0]
    )
    hot_df = join_player_names(
        keyed_df.filter(is_hot).distinct(), broadcast(accounts_df.filter(is_hot))
    )
    return to_player_records(
        join_player_names(keyed_df.filter(~is_hot), accounts_df)
        .distinct()
        .union(hot_df),
        *ENTRY_KEY
    )


def find_unresolved_entries(
    entries_df: DataFrame, accounts_df: DataFrame, caps: Mapping[str, int] = CAPS
) -> DataFrame:
    """Return entries within the cap whose player has no successful lookup, with the status and failure reason."""
    selected_df = filter_with_player_id(
        cap_raw_entries(entries_df, "puuid", "league_points", caps=caps)
    )
    statuses_df = accounts_df.select("puuid", "status", lit(True).alias("fetched"))
    reason = (
        when(col("fetched").isNull(), "never_fetched")
        .when(col("status").isNull(), "no_answer")
        .otherwise("http_error")
    )
    failed_df = selected_df.join(statuses_df, "puuid", "left").filter(
        ~is_success_status()
    )
    return failed_df.select(*ENTRY_KEY, "puuid", "status", reason.alias("reason"))


def count_outcomes(
    entries_df: DataFrame, accounts_df: DataFrame, caps: Mapping[str, int] = CAPS
) -> DataFrame:
    """Count entries by outcome per ladder, day and league. The outcome counts, including `over_cap`, sum to `seen`."""
    names_df = accounts_df.filter(is_success_status()).select(
        "puuid", display_name().isNotNull().alias("named")
    )
    outcome = (
        when(~is_non_empty("puuid"), "missing_key")
        .when(col("named").isNull(), "lookup_failed")
        .when(~col("named"), "incomplete_name")
        .otherwise("kept")
    )
    selected_counts_df = (
        cap_raw_entries(entries_df, "puuid", "league_points", caps=caps)
        .join(names_df, "puuid", "left")
        .withColumn("outcome", outcome)
        .groupBy(_LEAGUE_KEY)
        .agg(
            count("*").alias("selected"),
            *(count_if(col("outcome") == o).alias(o) for o in _OUTCOMES)
        )
    )
    # `seen` can exceed `selected` only in capped leagues, so count distinct entry positions for those alone.
    capped_leagues_df = deduplicate_entries(
        entries_df.filter(col("league").isin(list(caps)))
    )
    seen_counts_df = capped_leagues_df.groupBy(_LEAGUE_KEY).agg(
        count("*").alias("seen")
    )
    counts_df = selected_counts_df.join(seen_counts_df, _LEAGUE_KEY, "full").withColumn(
        "seen", coalesce("seen", "selected")
    )
    counts_df = counts_df.fillna(0, ["selected", *_OUTCOMES])
    over_cap = (col("seen") - col("selected")).alias("over_cap")
    return counts_df.select(*_LEAGUE_KEY, "seen", "selected", over_cap, *_OUTCOMES)


@query
def cap_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limit each day's master leagues to their top 100 entries, and number all leagues' entries in collection order."""
    return cap_and_number_entries(read_table(spark, data_dir, "ladder_entries"))


@query
def enrich_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build player records for uncapped ladders, enriched with names from the stored account directory."""
    num_buckets = get_directory_bucket_count(spark, data_dir)
    accounts_df = (
        read_directory(spark, data_dir, num_buckets)
        if num_buckets
        else read_table(spark, data_dir, "accounts")
    )
    return build_player_records(
        read_table(spark, data_dir, "ladder_entries"), accounts_df, num_buckets
    )


@query
def failed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the selected entries that are dropped because their name lookup failed or was never attempted."""
    return find_unresolved_entries(
        read_table(spark, data_dir, "ladder_entries"),
        read_table(spark, data_dir, "accounts"),
    )


@query
def collection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile entry counts per league: seen, selected, kept, and dropped by reason."""
    return count_outcomes(
        read_table(spark, data_dir, "ladder_entries"),
        read_table(spark, data_dir, "accounts"),
    )
