"""Check model jobs that have no SQL equivalent against brute-force results or held-out accuracy."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from downfield.columns import LABEL
from downfield.definitions import sql_definition
from downfield.plans import evaluation, extra_features
from tests.support import brute_force
from tests.support.compare import assert_same_rows, run_sql_definition

ID_COLUMNS = ["stat_id", "opp_id"]


@pytest.fixture(scope="module")
def sample(sample_dir) -> pd.DataFrame:
    """Return the sample model dataset with the tuned model's predictions in a `ridge` column."""
    pdf, features = brute_force.model_frame(sample_dir)
    return pdf.assign(ridge=brute_force.tune_reference_ridge(pdf, features)[1](pdf))


@pytest.fixture(scope="module")
def held_out(sample) -> pd.DataFrame:
    return sample[sample.split == "test"]


def align_rows(result, reference: pd.DataFrame) -> pd.DataFrame:
    """Collect `result` in the row order of `reference`. Each row must appear exactly once."""
    result_pdf = result.toPandas()
    assert len(result_pdf) == len(reference)
    return (
        result_pdf.set_index(ID_COLUMNS)
        .loc[pd.MultiIndex.from_frame(reference[ID_COLUMNS])]
        .set_index(reference.index)
    )


def rmse(pdf: pd.DataFrame, predictions: pd.Series) -> float:
    return np.sqrt(np.mean((predictions - pdf[LABEL]) ** 2))


def test_ablation_retunes_without_each_feature_group(spark, league_dir):
    pdf, features = brute_force.model_frame(league_dir)
    feature_groups = {
        "none": [],
        "context": features[:6],
        "current": ["ppr_points"],
        "lags": [
            name for name in features if name.endswith(("_prev_week", "_minus_roll3"))
        ],
        "rolling": [name for name in features if "_roll" in name],
        "opportunity": features[-8:],
    }
    expected = []
    for group_name, excluded_features in feature_groups.items():
        remaining_features = [
            name for name in features if name not in excluded_features
        ]
        alpha, predict = brute_force.tune_reference_ridge(pdf, remaining_features)
        metrics = {
            f"{split}_rmse": brute_force.compute_error_metrics(
                pdf[pdf.split == split], predict
            )["rmse"]
            for split in ("validation", "test")
        }
        metadata = {
            "left_out": group_name,
            "feature_count": np.int32(len(remaining_features)),
            "alpha": alpha,
        }
        expected.append(metadata | metrics)

    result = evaluation.feature_group_ablation(spark, league_dir)

    assert_same_rows(result, pa.Table.from_pylist(expected))


def test_prediction_intervals_use_validation_residual_quantiles(
    spark, sample_dir, sample, held_out
):
    result = align_rows(evaluation.prediction_intervals(spark, sample_dir), held_out)

    validation = sample[sample.split == "validation"]
    assert list(result.band) == list(np.clip(held_out.ridge // 5, 0, 3))
    for band, band_rows in result.groupby("band"):
        band_validation = validation[np.clip(validation.ridge // 5, 0, 3) == band]
        for quantile, bound in (
            (0.1, band_rows.lower_points),
            (0.9, band_rows.upper_points),
        ):
            offsets = bound - band_rows.prediction
            assert np.ptp(offsets) < 1e-9
            residuals = band_validation[LABEL] - band_validation.ridge
            assert brute_force.is_quantile(
                residuals, offsets.mean(), quantile, margin=0.001
            )


def test_bootstrap_intervals_match_normal_approximation(spark, sample_dir, held_out):
    errors = held_out.ridge - held_out[LABEL]

    result = (
        evaluation.metric_bootstrap_intervals(spark, sample_dir)
        .toPandas()
        .set_index("metric")
    )

    for metric, losses in {"mae": abs(errors), "mse": errors**2}.items():
        row = result.loc[metric]
        std_error = np.std(losses) / np.sqrt(len(losses))
        assert (row.row_count, row.estimate) == pytest.approx(
            (len(losses), losses.mean())
        )
        assert row.lower_bound == pytest.approx(
            losses.mean() - 1.96 * std_error, abs=std_error / 2
        )
        assert row.upper_bound == pytest.approx(
            losses.mean() + 1.96 * std_error, abs=std_error / 2
        )


@pytest.mark.parametrize("is_sliced", [False, True])
def test_each_pregame_feature_group_is_tuned_on_same_rows(
    spark, sample_dir, tmp_path, request, is_sliced
):
    if is_sliced:
        request.getfixturevalue("as_on_a_cluster")
    group_sources = {
        "team": ("team_offense_context", "team_targets"),
        "defense": ("opponent_defense_context", "points_allowed"),
        "upcoming": ("upcoming_game_context", "next_is_home"),
        "volatility": ("player_volatility", "points_min_5"),
        "trends": ("usage_trends", "targets_slope_5"),
    }

    def load_reference(name: str) -> pd.DataFrame:
        return run_sql_definition(sample_dir, name).to_pandas().set_index("stat_id")

    base = load_reference("training_dataset")
    status = load_reference("injury_filtered_dataset").injury_status
    feature_groups = {
        name: load_reference(job).loc[:, first_col:]
        for name, (job, first_col) in group_sources.items()
    }
    feature_groups["injury"] = (status == "questionable").to_frame()
    feature_groups |= {
        "all": pd.concat(feature_groups.values(), axis=1, join="inner"),
        "base": base[[]],
    }
    base_features = brute_force.get_feature_columns(base)
    pdf = base.join(feature_groups["all"], how="inner").query("2015 <= season <= 2024")
    pdf = pdf[
        np.isfinite(pdf[[*base_features, *feature_groups["all"]]].astype(float)).all(
            axis=1
        )
    ]
    splits = pd.cut(
        pdf.season, [2014, 2021, 2022, 2024], labels=["train", "validation", "test"]
    )

    result = extra_features.pregame_feature_model(
        spark, sample_dir, output_path=str(tmp_path)
    )

    assert result.count() == len(feature_groups)
    for name, *metrics in result.collect():
        features = [*base_features, *feature_groups[name]]
        alpha, predict = brute_force.tune_reference_ridge(
            pdf.assign(split=splits), features
        )
        eval_sets = (pdf[splits == split] for split in ("validation", "test"))
        rmses = [
            brute_force.compute_error_metrics(eval_set, predict)["rmse"]
            for eval_set in eval_sets
        ]
        assert metrics == pytest.approx(
            [len(features), (splits == "train").sum(), alpha, *rmses]
        )
    output = pd.read_parquet(tmp_path).set_index("stat_id")
    assert (
        output.shape == (len(pdf), 4 + 52 + 1)
        and output.split.to_dict() == splits.to_dict()
    )


def test_regression_metrics_cover_each_model_and_split(spark, sample_dir, sample):
    result = evaluation.regression_metrics(spark, sample_dir).toPandas()

    assert len(result) == 6
    for split, split_rows in sample.groupby("split"):
        metrics = result[result.split == split].set_index("model")
        assert list(metrics.row_count) == [len(split_rows)] * 2
        assert metrics.rmse["ridge"] == pytest.approx(
            rmse(split_rows, split_rows.ridge)
        )
        assert metrics.rmse["mlp"] == pytest.approx(metrics.rmse["ridge"], rel=0.1)
