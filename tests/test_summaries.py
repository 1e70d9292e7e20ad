"""Check approximate and iterative reports against exact in-memory computations."""

import numpy as np
import pandas as pd
import pytest

from downfield.models.clusters import add_clusters
from downfield.models.ratings import adjusted_ratings
from downfield.plans import summaries
from tests.support import brute_force
from tests.support.compare import run_sql_definition, values


@pytest.fixture(params=["sample_dir", "league_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def lines(data_dir) -> pd.DataFrame:
    return run_sql_definition(data_dir, "scored_lines").to_pandas()


@pytest.fixture
def receivers(lines) -> pd.DataFrame:
    return lines[(lines.position == "WR") & lines.player_id.notna()]


def assert_exact_ratings(result, lines: pd.DataFrame) -> None:
    expected = {}
    for season, games in lines.dropna(subset=["opponent_team", "ppr_points"]).groupby(
        "season"
    ):
        factors = {"player": games.player_id, "defense": games.opponent_team}
        one_hot = pd.concat(
            {kind: pd.get_dummies(ids) for kind, ids in factors.items()}, axis=1
        )
        design = one_hot.to_numpy(float)
        mean = games.ppr_points.mean()
        effects = np.linalg.solve(
            design.T @ design + 10 * np.eye(design.shape[1]),
            design.T @ (games.ppr_points - mean),
        )
        for entity, effect in zip(one_hot, effects, strict=True):
            expected[(season, *entity)] = (one_hot[entity].sum(), mean + effect)

    rows = result.collect()
    assert sorted(row[:3] for row in rows) == sorted(expected)
    for row in rows:
        assert (row.games, row.rating) == pytest.approx(expected[row[:3]], abs=5e-4)


def test_ratings_match_ridge_regression_solution(spark, data_dir, receivers):
    assert_exact_ratings(
        summaries.opponent_adjusted_ratings(spark, data_dir), receivers
    )


def test_ratings_converge_when_one_matchup_dominates(table):
    skewed_rows = [(2024, "HOT", "WALL", 30.0)] * 5_000 + [(2024, "HOT", "T0", 2.0)]
    other_rows = [
        (2024, f"P{game % 17}", f"T{game % 5}", float(game % 13))
        for game in range(2_000)
    ]
    lines = table(
        "season int, player_id string, opponent_team string, ppr_points double",
        *skewed_rows,
        *other_rows,
    )

    assert_exact_ratings(adjusted_ratings(lines), lines.toPandas())


def test_approx_quantiles_are_observed_scores_within_rank_tolerance(
    spark, data_dir, lines
):
    scored = lines.dropna(subset=["position", "ppr_points"])
    groups = dict(list(scored.groupby(["position", "season"]).ppr_points))
    groups |= {
        (name, None): scores for name, scores in scored.groupby("position").ppr_points
    }

    rows = summaries.points_quantiles_approx(spark, data_dir).collect()

    assert len(rows) == len(groups)
    for row in rows:
        scores = groups[row.position, row.season]
        assert row.games == len(scores)
        for name, level in summaries.SCORE_QUANTILES.items():
            assert np.isclose(scores, row[name]).any()
            assert brute_force.is_quantile(scores, row[name], level, margin=0.001)


def test_approx_distinct_receiver_counts_are_within_tolerance(
    spark, data_dir, receivers
):
    targeted = receivers[receivers.targets > 0]
    groups = dict(list(targeted.groupby(["season", "week"]).player_id))
    groups |= {
        (season, None): ids for season, ids in targeted.groupby("season").player_id
    }
    groups[None, None] = targeted.player_id

    rows = summaries.targeted_receivers_approx(spark, data_dir).collect()

    assert len(rows) == len(groups)
    for row in rows:
        ids = groups[row.season, row.week]
        assert row.line_count == len(ids)
        assert row.receivers == pytest.approx(ids.nunique(), rel=0.05, abs=2)


def test_archetypes_are_converged_clusters_ordered_by_targets(
    spark, data_dir, receivers
):
    seasons = receivers.groupby(["player_id", "season"])
    profiles = (
        seasons[list(summaries.USAGE_PROFILE.values())]
        .mean()[seasons.size() >= 4]
        .fillna(0)
    )

    result = (
        summaries.usage_archetypes(spark, data_dir)
        .orderBy("player_id", "season")
        .toPandas()
    )

    feature_cols = list(summaries.USAGE_PROFILE)
    np.testing.assert_allclose(result[feature_cols], profiles)
    points = brute_force.standardise(result, result, feature_cols)
    centroids = np.array(
        [points[result.archetype == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert (np.diff(centroids[:, 0]) > 0).all()
    nearest = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest == result.archetype) > 0.98


@pytest.mark.parametrize(
    ("profiles", "numbers"),
    [
        ([], []),
        ([7.0] * 3, [0]),
        ([9.0, 1.0, 1.0, 4.0], [0, 1, 2]),
        ([0.0] * 500 + [1e-4, 2e-4, 3e-4] + [50.0] * 500, [0, 1, 2, 3, 4]),
    ],
)
def test_cluster_count_matches_distinct_profile_count(table, profiles, numbers):
    df = table("usage double", *zip(profiles))

    clustered_df = add_clusters(df, ["usage"], 5, "cluster")

    assert values(clustered_df.distinct(), "cluster", "usage") == numbers
