"""Team-level aggregates: trailing weekly means and target distribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, zeroifnull

from downfield.functions.history import LONG_SPAN, previous_games_window


def compute_trailing_weekly_means(
    lines: DataFrame, team_col: str, stats: Sequence[str]
) -> DataFrame:
    """For each team and week, average each stat's weekly total over the team's previous five weeks.

    `team_col` is the column to group by, and the `weeks` output column counts the weeks averaged.
    Stat lines are aggregated before windowing, so even a heavily skewed team has one row per week.
    """
    weekly_totals_df = (
        lines.where(col(team_col).isNotNull())
        .groupBy(team_col, "season", "week")
        .agg(*(zeroifnull(F.sum(stat)).alias(stat) for stat in stats))
    )
    trailing_window = previous_games_window(
        Window.partitionBy(team_col).orderBy("season", "week"), LONG_SPAN
    )
    return weekly_totals_df.select(
        team_col,
        "season",
        "week",
        count("*").over(trailing_window).alias("weeks"),
        *(avg(stat).over(trailing_window).alias(stat) for stat in stats),
    )


def build_depth_chart(lines: DataFrame) -> DataFrame:
    """Compute each targeted player's season target share, depth rank and team target concentration.

    Ranks are computed over a team's distinct target totals, which keeps the window small even if
    the team has a very large number of players.
    """
    team_season_keys = ["team", "season"]
    targets = col("targets")
    player_count = col("_players")
    player_totals_df = (
        lines.where(targets > 0)
        .dropna(subset=["team", "player_id"])
        .groupBy(*team_season_keys, "player_id")
        .agg(F.sum(targets).alias("targets"))
    )
    team_window = Window.partitionBy(*team_season_keys)
    higher_ranked_window = team_window.orderBy(desc(targets)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    share = col("season_share")
    ranks_df = (
        player_totals_df.groupBy(*team_season_keys, "targets")
        .agg(count("*").alias("_players"))
        .withColumn(
            "season_share", targets / F.sum(targets * player_count).over(team_window)
        )
        .withColumn(
            "depth_rank",
            (zeroifnull(F.sum(player_count).over(higher_ranked_window)) + 1).cast(
                "int"
            ),
        )
        .withColumn(
            "team_concentration", F.sum(share * share * player_count).over(team_window)
        )
    )
    return player_totals_df.join(ranks_df, [*team_season_keys, "targets"]).select(
        *player_totals_df.columns, "season_share", "depth_rank", "team_concentration"
    )
