"""Player overlap between ladders, which causes double counting in cross-ladder totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
)

from ladderworks.catalog import query
from ladderworks.operators.entries import filter_with_player_id
from ladderworks.operators.joins import join_groups
from ladderworks.operators.listings import MEMBER_KEY
from ladderworks.sources.tables import read_table


def shared_players(entries: DataFrame, num_blocks: int = 64) -> DataFrame:
    """Return the sizes, shared player count and Jaccard index for each pair of ladders with a player in common.

    Players are never compared pairwise. Each player's ladders are hashed into at most `num_blocks` arrays,
    and identical array pairs are aggregated before being exploded. This bounds the join output for a player
    on many ladders and distributes that player's ladder pairs across the cluster to avoid skew.
    """
    members = filter_with_player_id(entries).select(*MEMBER_KEY).distinct()
    ladder_blocks = members.groupBy(
        "puuid", pmod(F.hash("ladder_id"), lit(num_blocks)).alias("block")
    ).agg(sort_array(collect_list("ladder_id")).alias("ladders"))
    left, right = (
        ladder_blocks.toDF("puuid", f"block_{side}", f"ladders_{side}") for side in "xy"
    )
    is_same_block = col("block_x") == col("block_y")
    has_ladder_pair = (col("block_x") < col("block_y")) | (
        is_same_block & (array_size("ladders_x") > 1)
    )
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_pairs = (
        left.join(right, "puuid")
        .filter(has_ladder_pair)
        .groupBy("ladders_x", "ladders_y", is_same_block.alias("same_list"))
        .agg(count("*").alias("players"))
        .repartition(num_partitions, "ladders_x", "ladders_y")
    )
    ladder_pairs = (
        block_pairs.withColumn("x", explode("ladders_x"))
        .withColumn("y", explode("ladders_y"))
        .filter(~col("same_list") | (col("x") < col("y")))
        .groupBy(
            least("x", "y").alias("ladder_a"), greatest("x", "y").alias("ladder_b")
        )
        .agg(F.sum("players").alias("shared_players"))
    )
    sizes = members.groupBy("ladder_id").count()
    for side in "ab":
        ladder_pairs = join_groups(
            ladder_pairs,
            sizes.toDF(f"ladder_{side}", f"players_{side}"),
            [f"ladder_{side}"],
        )
    shared_count = col("shared_players")
    jaccard = shared_count / (col("players_a") + col("players_b") - shared_count)
    return ladder_pairs.select(
        "ladder_a",
        "ladder_b",
        "players_a",
        "players_b",
        shared_count,
        jaccard.alias("jaccard"),
    )


@query
def ladder_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the players shared by each pair of ladders."""
    return shared_players(read_table(spark, data_dir, "ladder_entries"))
