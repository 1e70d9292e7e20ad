"""Opponent-adjusted ratings for receivers and defenses, fitted jointly.

A stat line's points are modelled as the season mean plus a player effect plus a defense effect,
fitted by least squares with a ridge penalty on the effects. Each season has an unknown per player
and team, so all vectors are DataFrames. Given the defense effects, each player effect has a closed
form. Substituting it leaves a linear system in the defense effects, solved by conjugate gradients.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, avg, broadcast, col, count, lit

from downfield.columns import POINTS
from downfield.operators.joins import prepare_for_skew_join
from downfield.runtime.workspace import IterationCheckpointer, materialize

_PLAYER = ["season", "player_id"]
_DEFENSE = ["season", "opponent_team"]
_MAX_ITERATIONS = 200


def adjusted_ratings(
    stat_lines: DataFrame, penalty: float = 10.0, tolerance: float = 5e-4
) -> DataFrame:
    """Return `games` and `rating` per season, `kind` ('player' or 'defense') and `entity`.

    A rating is the season mean plus the entity's effect, within `tolerance` of the exact solution.
    """
    matchups = materialize(_aggregate_matchups(stat_lines))
    defense_effects = _solve_defense_effects(matchups, penalty, tolerance)
    player_effects = _solve_player_effects(
        matchups.join(defense_effects.select(*_DEFENSE, "effect"), _DEFENSE),
        col("surplus") - col("games") * col("effect"),
        penalty,
    )
    return _effects_to_ratings(player_effects, "player", "player_id").unionByName(
        _effects_to_ratings(defense_effects, "defense", "opponent_team")
    )


def _aggregate_matchups(stat_lines: DataFrame) -> DataFrame:
    """Aggregate `games` and `surplus` (points above the season `mean`) per player and defense.

    The means are broadcast, since there is only one per season.
    """
    valid_lines = stat_lines.dropna(subset=[*_PLAYER, *_DEFENSE, POINTS])
    season_means = valid_lines.groupBy("season").agg(avg(POINTS).alias("mean"))
    return (
        valid_lines.groupBy("season", "player_id", "opponent_team")
        .agg(count("*").alias("games"), F.sum(POINTS).alias("points"))
        .join(broadcast(season_means), "season")
        .withColumn("surplus", col("points") - col("games") * col("mean"))
    )


def _effects_to_ratings(effects: DataFrame, kind: str, entity_col: str) -> DataFrame:
    return effects.select(
        "season",
        lit(kind).alias("kind"),
        col(entity_col).alias("entity"),
        "games",
        (col("mean") + col("effect")).alias("rating"),
    )


def _solve_player_effects(
    matchups: DataFrame, target: Column, penalty: float
) -> DataFrame:
    """Compute each player's closed-form ridge `effect` for `target`, a points total per matchup."""
    games = F.sum("games")
    return matchups.groupBy(*_PLAYER).agg(
        games.alias("games"),
        any_value("mean").alias("mean"),
        (F.sum(target) / (games + penalty)).alias("effect"),
    )


def _defense_residuals(
    matchups: DataFrame, target: Column, penalty: float
) -> DataFrame:
    """Compute `rest`, each defense's residual of `target` after removing the player effects.

    `diagonal` is the defense's diagonal entry in the system matrix.
    """
    games = col("games")
    player_effects = _solve_player_effects(matchups, target, penalty).select(
        *_PLAYER, "effect", (games + penalty).alias("inertia")
    )
    return (
        matchups.join(prepare_for_skew_join(player_effects), _PLAYER)
        .groupBy(*_DEFENSE)
        .agg(
            F.sum(games).alias("games"),
            any_value("mean").alias("mean"),
            F.sum(target - games * col("effect")).alias("rest"),
            (F.sum(games * (1 - games / col("inertia"))) + penalty).alias("diagonal"),
        )
    )


def _add_matvec_product(
    state: DataFrame, matchups: DataFrame, penalty: float
) -> DataFrame:
    """Add `response`, the product of the system matrix and the `direction` vector."""
    direction = col("direction")
    with_direction = matchups.join(state.select(*_DEFENSE, "direction"), _DEFENSE)
    residuals = _defense_residuals(with_direction, col("games") * direction, penalty)
    joined = state.join(residuals.select(*_DEFENSE, "rest"), _DEFENSE)
    return joined.withColumn("response", col("rest") + penalty * direction).drop("rest")


def _solve_defense_effects(
    matchups: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Solve for the defense effects by Jacobi-preconditioned conjugate gradients, starting at 0.

    Every row of the system is diagonally dominant by at least the penalty, so each effect's error
    is at most the largest absolute residual divided by the penalty. This is the stopping criterion.
    """
    residual = col("residual")
    direction = col("direction")
    response = col("response")
    preconditioned = residual / col("diagonal")
    state = (
        materialize(_defense_residuals(matchups, col("surplus"), penalty))
        .withColumnRenamed("rest", "residual")
        .withColumns({"effect": lit(0.0), "direction": lit(0.0)})
    )
    previous_rho = None
    checkpointer = IterationCheckpointer()
    for _ in range(_MAX_ITERATIONS):
        rho, max_residual = state.agg(
            F.sum(residual * preconditioned), F.max(F.abs(residual))
        ).first()
        if max_residual is None or max_residual <= tolerance * penalty:
            return state

        beta = rho / previous_rho if previous_rho else 0.0
        state = state.withColumn("direction", preconditioned + beta * direction)
        state = checkpointer.materialize(_add_matvec_product(state, matchups, penalty))

        step_size = rho / state.agg(F.sum(direction * response)).first()[0]
        state = state.withColumns(
            {
                "effect": col("effect") + step_size * direction,
                "residual": residual - step_size * response,
            }
        )
        previous_rho = rho
    raise ArithmeticError(
        f"The ratings did not converge in {_MAX_ITERATIONS} iterations"
    )
