"""Transform league entries into player records: apply league caps, look up names and order each snapshot."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, dense_rank, desc, row_number, when

from ladderworks.functions.players import (
    display_name,
    is_non_empty,
    is_success_status,
    league_order,
    points_or_zero,
    tier_label,
)
from ladderworks.operators.ranking import (
    deduplicate_sorted,
    add_row_number_by_position,
    top_ranked_per_key,
)
from ladderworks.rules import CAPS, LEAGUES
from ladderworks.schemas import API_NAMES, ENTRY_KEY, PLAYER_SCHEMA, SNAPSHOT_KEY

# Maximum number of entries per snapshot to sort in a single task.
MAX_SORTED_ENTRIES = 100_000


def deduplicate_entries(entries: DataFrame, *columns: str) -> DataFrame:
    """Select the entry key and `columns`, dropping duplicate deliveries."""
    return entries.select(*ENTRY_KEY, *columns).distinct()


def with_default_points(entries: DataFrame) -> DataFrame:
    return entries.withColumn("league_points", points_or_zero())


def filter_with_player_id(entries: DataFrame) -> DataFrame:
    """Keep entries with a non-empty player ID. IDs are opaque, so they are never trimmed."""
    return entries.filter(is_non_empty("puuid"))


def cap_order() -> list[Column]:
    """Return the sort order for applying caps: points descending, with ties broken by API order."""
    return [desc("league_points"), asc("entry_pos")]


def cap_leagues(
    entries: DataFrame,
    keys: Sequence[str] = SNAPSHOT_KEY,
    caps: Mapping[str, int] = CAPS,
) -> DataFrame:
    """Limit each capped league in a snapshot to its top entries. Missing points default to 0.

    Caps are applied before any cleaning, so entries dropped later still count towards the cap. `sort_pos`
    orders a league's entries: by points if the cap removed any, otherwise in API order.
    """
    return reduce(DataFrame.unionByName, split_and_cap_leagues(entries, keys, caps))


def cap_raw_entries(
    entries: DataFrame, *columns: str, caps: Mapping[str, int] = CAPS
) -> DataFrame:
    """Apply `cap_leagues` to the entry key and `columns`, dropping duplicate deliveries."""
    return reduce(
        DataFrame.unionByName,
        split_and_cap_leagues(
            entries.select(*ENTRY_KEY, *columns), caps=caps, distinct=True
        ),
    )


def split_and_cap_leagues(
    entries: DataFrame,
    keys: Sequence[str] = SNAPSHOT_KEY,
    caps: Mapping[str, int] = CAPS,
    distinct: bool = False,
) -> list[DataFrame]:
    """Return one DataFrame for all uncapped leagues, followed by one per capped league. See `cap_leagues`.

    Capped leagues are ranked separately because only a constant limit is pushed down before the shuffle.
    For the same reason, `distinct` deduplicates after the limit rather than before it.
    """
    entries = with_default_points(entries)
    league_keys = [*keys, "league"]
    rank_fn = dense_rank if distinct else row_number
    api_position = col("entry_pos")
    uncapped = entries.filter(~col("league").isin(list(caps))).withColumn(
        "sort_pos", api_position
    )
    league_dfs = [uncapped.distinct() if distinct else uncapped]
    for league, cap in caps.items():
        ranked = top_ranked_per_key(
            entries.filter(col("league") == league),
            league_keys,
            cap_order(),
            cap + 1,
            rank_fn,
        )
        exceeds_cap = F.max("place").over(Window.partitionBy(*league_keys)) > cap
        ordered = ranked.withColumn(
            "sort_pos", when(exceeds_cap, col("place")).otherwise(api_position)
        )
        capped = ordered.filter(col("place") <= cap).drop("place")
        league_dfs.append(
            deduplicate_sorted(capped, league_keys, ["sort_pos"])
            if distinct
            else capped
        )
    return league_dfs


def add_snapshot_positions(
    entries: DataFrame,
    keys: Sequence[str],
    leagues: Sequence[str] = LEAGUES,
    largest: int | None = None,
) -> DataFrame:
    """Add a one-based `snapshot_pos` to capped entries of `leagues`, ordered by league and then `sort_pos`.

    Block-wise numbering scales to any snapshot size but evaluates the entries twice. If `largest`, an upper bound on
    snapshot size, is small enough, a single sort is used instead, which also co-locates each snapshot for the next step.
    """
    df = entries.withColumn("_league_order", league_order(leagues=leagues))
    order_cols = ["_league_order", "sort_pos"]
    if largest is None or largest > MAX_SORTED_ENTRIES:
        return add_row_number_by_position(df, keys, order_cols, "snapshot_pos").drop(
            "_league_order"
        )
    position = (
        row_number().over(Window.partitionBy(*keys).orderBy(*order_cols)).cast("long")
    )
    return (
        df.dropna(subset=list(keys))
        .withColumn("snapshot_pos", position)
        .drop("_league_order")
    )


def max_snapshot_size(entries: DataFrame, caps: Mapping[str, int] = CAPS) -> int:
    """Return an upper bound on the number of landed entries per ladder and day after capping."""
    uncapped_counts = (
        entries.filter(~col("league").isin(list(caps))).groupBy(*SNAPSHOT_KEY).count()
    )
    (max_uncapped,) = uncapped_counts.agg(F.max("count")).first()
    return (max_uncapped or 0) + sum(caps.values())


def get_named_accounts(accounts: DataFrame) -> DataFrame:
    """Return `puuid` and `summoner_name` for accounts whose stored lookup succeeded with a complete name."""
    names = accounts.filter(is_success_status()).select(
        "puuid", display_name().alias("summoner_name")
    )
    return names.filter(col("summoner_name").isNotNull())


def join_player_names(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add `summoner_name` from `accounts`, dropping entries whose player has no complete name."""
    return filter_with_player_id(entries).join(get_named_accounts(accounts), "puuid")


def to_player_records(named_entries: DataFrame, *label_cols: str) -> DataFrame:
    """Project named entries to `label_cols` followed by the seven fields of a snapshot record."""
    records = (
        with_default_points(named_entries)
        .withColumn("tier", tier_label())
        .withColumnsRenamed(API_NAMES)
    )
    return records.select(*label_cols, *PLAYER_SCHEMA.names)
