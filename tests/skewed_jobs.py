"""Script that runs jobs on skewed synthetic entries (a third in one ladder) in a plain session with event logging."""

import sys

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, concat, lit, md5, pmod, when, xxhash64

from ladderworks.operators.listings import join_ladder_calendar
from ladderworks.plans.models.win_rates import shrink_win_rates
from ladderworks.plans.reports.standings import rank_all_players
from ladderworks.schemas import TABLES
from ladderworks.sources.tables import empty_dataframe

NUM_ROWS = 120_000

# Lower the size thresholds and disable auto-broadcast so Spark treats this small dataset like a large table.
SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.files.maxPartitionBytes": "64k",
}


def main(event_log_dir: str) -> None:
    spark = (
        SparkSession.builder.master("local[4]")
        .config(map=SPARK_CONF | {"spark.eventLog.dir": event_log_dir})
        .getOrCreate()
    )
    row_id = col("id")
    is_hot_key = row_id % 3 == 0
    uniform_key = pmod(xxhash64("id"), lit(400)) + 2
    entries = spark.range(NUM_ROWS, numPartitions=24).select(
        when(is_hot_key, 1).otherwise(uniform_key).alias("ladder_id"),
        lit("2025-10-25").cast("date").alias("snapshot_date"),
        when(is_hot_key, "master")
        .otherwise(concat(lit("league"), uniform_key % 40))
        .alias("league"),
        row_id.alias("entry_pos"),
        md5(row_id.cast("string")).alias("puuid"),
        when(is_hot_key, 0).otherwise(uniform_key).alias("league_points"),
        (row_id % 7).alias("wins"),
        (row_id % 5).alias("losses"),
    )
    accounts = empty_dataframe(spark, TABLES["accounts"])
    for result in (
        join_ladder_calendar(entries),
        rank_all_players(entries, accounts),
        shrink_win_rates(entries),
    ):
        result.write.format("noop").mode("overwrite").save()
    spark.stop()


if __name__ == "__main__":
    main(sys.argv[1])
