"""Checks for player name collisions, which matter because published tables omit the player ID."""

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, pandas_udf

from ladderworks.catalog import query
from ladderworks.operators.components import connected_components
from ladderworks.operators.entries import get_named_accounts
from ladderworks.operators.joins import join_groups
from ladderworks.sources.tables import read_table
from ladderworks.sources.workspace import materialize


def name_key(name_col: str) -> Column:
    """Normalize a name to Unicode NFC, lowercase it and remove spaces.

    Uses a pandas UDF because Spark has no built-in Unicode normalization.
    """

    @pandas_udf("string")
    def normalize_names(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.lower().str.replace(" ", "")

    return normalize_names(name_col)


def find_confusable_names(accounts: DataFrame) -> DataFrame:
    """Find accounts that share a normalized name, with counts of normalized and exact matches."""
    keyed = materialize(
        get_named_accounts(accounts).withColumn("name_key", name_key("summoner_name")),
        "name-keys",
    )
    name_counts = keyed.groupBy("name_key", "summoner_name").agg(
        count("*").alias("exact_matches")
    )
    group_sizes = name_counts.groupBy("name_key").agg(
        F.sum("exact_matches").alias("group_size")
    )
    collisions = join_groups(
        name_counts, group_sizes.where(col("group_size") > 1), ["name_key"]
    )
    return join_groups(keyed, collisions, ["name_key", "summoner_name"]).select(
        "puuid",
        col("summoner_name").alias("summonerName"),
        "name_key",
        "group_size",
        "exact_matches",
    )


def group_players_by_shared_name(snapshots: DataFrame) -> DataFrame:
    """Group players into connected components, where an edge means they have used the same name.

    Each player is linked only to the lowest `puuid` that used the name, so the number of edges per name
    is linear in the number of players.
    """
    player_names = materialize(
        snapshots.select("summoner_name", "puuid").distinct(), "carried-names"
    )
    name_stats = player_names.groupBy("summoner_name").agg(
        F.min("puuid").alias("b"), count("*").alias("holders")
    )
    edges = join_groups(
        player_names, name_stats.where(col("holders") > 1), ["summoner_name"]
    )
    members = connected_components(
        edges.select(col("puuid").alias("a"), "b")
    ).withColumnRenamed("node", "puuid")
    component_stats = (
        player_names.join(members, "puuid")
        .groupBy("component")
        .agg(
            F.min("puuid").alias("group_id"),
            count_distinct("puuid").alias("group_size"),
            count_distinct("summoner_name").alias("group_names"),
        )
    )
    return join_groups(members, component_stats, ["component"]).drop("component")


@query
def lookalike_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct players whose display names match after normalization."""
    return find_confusable_names(read_table(spark, data_dir, "accounts"))


@query
def name_handover_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts whose histories are conflated in tables keyed by name."""
    return group_players_by_shared_name(read_table(spark, data_dir, "player_snapshots"))
