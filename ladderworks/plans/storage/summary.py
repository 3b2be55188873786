"""Incremental daily tier summary that handles late-arriving snapshots and logs every revision.

Sums and counts are stored instead of means, so each load only needs to read its own input rows.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from ladderworks.catalog import query
from ladderworks.functions.clock import day_start_utc, local_date
from ladderworks.functions.players import win_rate
from ladderworks.operators.ranking import last_row_per_key
from ladderworks.sources.keyed_table import KeyedTable
from ladderworks.sources.tables import read_table
from ladderworks.sources.workspace import cached, resolve_output_dir

_GROUP_KEY = ["snapshot_date", "tier"]
_REVISION_SCHEMA = (
    "snapshot_date date, tier string, load_date date, added_rows bigint, revision bigint, numberOfPlayers bigint, "
    "points_sum double, points_count bigint, rate_sum double, rate_count bigint"
)
_TOTAL_COLUMNS = (
    "revision",
    "numberOfPlayers",
    "points_sum",
    "points_count",
    "rate_sum",
    "rate_count",
)


class VersionedSummary:
    """Manage the `summary` and `revisions` tables under one output directory."""

    def __init__(self, spark: SparkSession, output: str):
        self._summary = KeyedTable(
            spark, f"{output}/summary", _REVISION_SCHEMA, _GROUP_KEY
        )
        self._log = KeyedTable(
            spark, f"{output}/revisions", _REVISION_SCHEMA, [*_GROUP_KEY, "load_date"]
        )

    def load(self, snapshots: DataFrame, end_date: date) -> None:
        """Apply daily loads (Seoul time) from the last loaded date through `end_date`, inclusive.

        The last loaded date may have been incomplete, so its revisions are recomputed from the preceding
        ones. Multiple days are processed in one pass, each logging its own revision. The summary is written
        last, so a retry after an interruption recomputes and overwrites the same revisions.
        """
        (last_load_date,) = self._summary.read().agg(F.max("load_date")).first()
        if last_load_date and end_date < last_load_date:
            return
        pending = snapshots.filter(
            col("landed_at") < day_start_utc(lit(end_date + timedelta(days=1)))
        )
        if last_load_date:
            pending = pending.filter(
                col("landed_at") >= day_start_utc(lit(last_load_date))
            )
        finalized = self._log.read().filter(
            col("load_date") < lit(last_load_date).cast("date")
        )
        with cached(
            self._revise(
                pending, last_row_per_key(finalized, _GROUP_KEY, ["load_date"])
            )
        ) as revisions:
            self._log.replace(revisions)
            self._summary.replace(
                last_row_per_key(revisions, _GROUP_KEY, ["load_date"])
            )

    def current(self) -> DataFrame:
        """Return the latest revision for each day and tier."""
        return _with_means(self._summary.read())

    def revisions(self) -> DataFrame:
        """Return all revisions for each day and tier."""
        return _with_means(self._log.read())

    def _revise(self, pending: DataFrame, previous_totals: DataFrame) -> DataFrame:
        deltas = pending.groupBy(
            *_GROUP_KEY, local_date("landed_at").alias("load_date")
        ).agg(
            count("*").alias("added_rows"),
            lit(1).alias("revision"),
            count("*").alias("numberOfPlayers"),
            F.sum(col("league_points").cast("double")).alias("points_sum"),
            count("league_points").alias("points_count"),
            F.sum(win_rate()).alias("rate_sum"),
            count(win_rate()).alias("rate_count"),
        )
        baseline = previous_totals.withColumn("added_rows", lit(0))
        window = Window.partitionBy(_GROUP_KEY).orderBy("load_date")
        running_totals = baseline.unionByName(deltas).withColumns(
            {name: F.sum(name).over(window) for name in _TOTAL_COLUMNS}
        )
        return running_totals.filter(col("added_rows") > 0)


def _with_means(revisions: DataFrame) -> DataFrame:
    return revisions.select(
        *_GROUP_KEY,
        "load_date",
        col("revision").cast("int"),
        "added_rows",
        "numberOfPlayers",
        try_divide("points_sum", "points_count").alias("averageLeaguePoints"),
        try_divide("rate_sum", "rate_count").alias("averageWinRate"),
    )


@query
def incremental_tier_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill earlier daily loads, apply the latest load, and return the revision log."""
    snapshots = read_table(spark, data_dir, "player_snapshots")
    summary = VersionedSummary(spark, resolve_output_dir(spark, output, "revisions"))
    (latest_load_date,) = (
        snapshots.agg(F.max("landed_at").alias("landed_at"))
        .select(local_date("landed_at"))
        .first()
    )
    if latest_load_date is not None:
        summary.load(snapshots, latest_load_date - timedelta(days=1))
        summary.load(snapshots, latest_load_date)
    return summary.revisions()
