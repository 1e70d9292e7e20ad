"""Tests for pregame lookup joins on wide feature DataFrames."""

import pytest

from downfield.operators import form, pregame
from downfield.plans import extra_features
from tests.support.compare import assert_same_rows


def test_lookups_exclude_career_features_and_incomplete_rows(
    spark, sample_dir, tmp_path, monkeypatch
):
    captured = []
    original_filter = pregame.keep_likely_to_play

    def spy_filter(games, injuries):
        captured.append(original_filter(games, injuries))
        return captured[-1]

    monkeypatch.setattr(pregame, "keep_likely_to_play", spy_filter)

    extra_features.pregame_feature_model(spark, sample_dir, output_path=str(tmp_path))

    (games,), output = captured, spark.read.parquet(str(tmp_path))
    career_features = {
        "ppr_points_rolling_5",
        *form.VOLATILITY_FEATURES,
        *form.TREND_FEATURES,
    }
    assert career_features <= set(output.columns) - set(games.columns)
    assert games.count() == output.count() > 0


@pytest.mark.usefixtures("as_on_a_cluster")
def test_lookups_preserve_features_of_rows_with_duplicate_or_null_ids(table):
    games = table(
        "stat_id long, team string, form double",
        *[
            (1, "A", 1.0),
            (1, "A", 1.0),
            (1, "B", 2.0),
            (None, "A", 3.0),
            (2, None, 4.0),
        ],
    )
    teams = table("team string, rating int", ("A", 7), ("B", 9))

    result = pregame.with_lookups(games, lambda keys_df: keys_df.join(teams, "team"))

    expected = games.join(teams, "team")
    assert sorted(result.columns) == sorted(expected.columns)
    assert_same_rows(result.select(expected.columns), expected)
