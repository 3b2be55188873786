"""Adjust mean points so that they are comparable across ladders.

A player's mean points on a ladder are modeled as the global mean plus a player effect plus a ladder effect,
fitted by least squares with a ridge penalty of 1 on every effect. Given the ladder effects, each player effect
has a closed form. Substituting it leaves one equation per ladder, coupled only through players on multiple
ladders. This system is solved by the conjugate gradient method, with all vectors stored as DataFrames.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from ladderworks.catalog import query
from ladderworks.operators.entries import deduplicate_entries, filter_with_player_id
from ladderworks.operators.joins import join_groups
from ladderworks.operators.listings import MEMBER_KEY
from ladderworks.sources.tables import read_table
from ladderworks.sources.workspace import materialize


def adjusted_points(
    entries: DataFrame, tolerance: float = 1e-7, max_iterations: int = 500
) -> DataFrame:
    """Return each ladder's player count, raw mean points, and expected points for an average player.

    The solver converges when no ladder effect would change by more than `tolerance` points.
    """
    with_points = filter_with_player_id(entries).filter(
        col("league_points").isNotNull()
    )
    deduplicated = deduplicate_entries(with_points, "puuid", "league_points")
    member_means = deduplicated.groupBy(*MEMBER_KEY).agg(
        avg("league_points").alias("y")
    )
    player_totals = member_means.groupBy("puuid").agg(
        count("*").alias("ladders"), F.sum("y").alias("y_total")
    )
    observations = materialize(
        join_groups(member_means, player_totals, ["puuid"]), "player-means"
    )
    global_mean = observations.agg(avg("y")).first()[0] or 0.0

    # A player effect is `weight` times the sum of the player's residuals after the global mean and ladder effects.
    weight = 1 / (col("ladders") + 1)
    is_multi_ladder = col("ladders") > 1
    links = observations.filter(is_multi_ladder).select(
        *MEMBER_KEY, weight.alias("weight")
    )
    equations = observations.groupBy("ladder_id").agg(
        count("*").alias("players"),
        avg("y").alias("raw_points"),
        (1 + F.sum(1 - weight)).alias("diagonal"),
        (1 + F.sum(when(is_multi_ladder, 1.0).otherwise(1 - weight))).alias("own"),
        F.sum(
            col("y")
            - global_mean
            - weight * (col("y_total") - col("ladders") * global_mean)
        ).alias("residual"),
    )
    solution = _solve_conjugate_gradient(
        equations, materialize(links, "ladder-links"), tolerance, max_iterations
    )
    return solution.select(
        "ladder_id",
        "players",
        "raw_points",
        (col("effect") + global_mean).alias("adjusted_points"),
    )


def _solve_conjugate_gradient(
    equations: DataFrame, links: DataFrame, tolerance: float, max_iterations: int
) -> DataFrame:
    """Solve the linear system and add each ladder's `effect`.

    Uses the Chronopoulos-Gear variant of the preconditioned conjugate gradient method, which needs one
    matrix-vector product and one aggregation per iteration.
    """
    zero = lit(0.0)
    state = equations.withColumns(
        {"effect": zero, "direction": zero, "direction_image": zero}
    )
    precond_residual = col("guess")
    matvec = col("image")
    residual = col("residual")
    previous = None
    for _ in range(max_iterations):
        state = materialize(
            _multiply_matrix_vector(
                state.withColumn("guess", residual / col("diagonal")), links
            ),
            "ladder-effects",
        )
        max_update, gamma, delta = state.agg(
            F.max(F.abs(precond_residual)),
            F.sum(residual * precond_residual),
            F.sum(matvec * precond_residual),
        ).first()
        if max_update is None or max_update <= tolerance:
            return state
        beta = gamma / previous[0] if previous else 0.0
        alpha = gamma / (delta - (beta * gamma / previous[1] if previous else 0.0))
        previous = gamma, alpha
        state = state.withColumns(
            {
                "direction": precond_residual + beta * col("direction"),
                "direction_image": matvec + beta * col("direction_image"),
            }
        ).withColumns(
            {
                "effect": col("effect") + alpha * col("direction"),
                "residual": residual - alpha * col("direction_image"),
            }
        )
    raise RuntimeError(
        f"The ladders' effects did not settle within {max_iterations} iterations."
    )


def _multiply_matrix_vector(state: DataFrame, links: DataFrame) -> DataFrame:
    """Multiply the system matrix by the `guess` column and store the result in `image`.

    A player has one link per ladder, so the window partitions are small. The link terms are summed per
    ladder in the same shuffle as the ladder's state row.
    """
    link_values = join_groups(links, state.select("ladder_id", "guess"), ["ladder_id"])
    coupling_term = F.sum(col("weight") * col("guess")).over(
        Window.partitionBy("puuid")
    )
    terms = state.withColumn("image", col("own") * col("guess")).unionByName(
        link_values.select("ladder_id", (-coupling_term).alias("image")),
        allowMissingColumns=True,
    )
    passthrough_cols = (
        F.max(column).alias(column)
        for column in state.columns
        if column not in ("ladder_id", "image")
    )
    return terms.groupBy("ladder_id").agg(
        F.sum("image").alias("image"), *passthrough_cols
    )


@query
def ladder_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ladder's effect on points, controlling for player strength."""
    return adjusted_points(read_table(spark, data_dir, "ladder_entries"))
