import functools
import subprocess
import sys
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col, lit, when

from downfield.columns import LABEL
from downfield.models.importance import permutation_importance
from downfield.models.learners import fit_logistic_probability
from downfield.models.moments import compute_grouped_moments, compute_moments
from downfield.models.ridge import Ridge, tune_ridge
from downfield.models.scaling import EmptySplitError
from downfield.models.scoring import compute_regression_metrics, build_predictions
from downfield.models.uncertainty import add_prediction_intervals, bootstrap_errors
from downfield.operators.diagnostics import binned_comparison, ranking_metrics
from downfield.operators.model_rows import filter_by_split
from tests.support.compare import assert_same_rows, values

FEATURES = ["a", "b", "a_minus_b", "constant", "noise"]
PREDICTION_SCHEMA = "actual double, prediction double"


@pytest.fixture(scope="module")
def rows(spark):
    """Return a dataset with collinear, constant and uninformative features and a nonlinear label."""
    a, b, noise, label_noise = np.random.default_rng(0).normal(size=(4, 6_000))
    pdf = pd.DataFrame(
        {
            "stat_id": range(len(a)),
            "split": ["train", "train", "validation", "test"] * (len(a) // 4),
            **dict(zip(FEATURES, [a, b, a - b, 0.1, noise + 1e6], strict=True)),
            LABEL: 2 * a + 3 * abs(b) + 0.1 * label_noise,
        }
    )
    return spark.createDataFrame(pa.table(pdf))


def test_moments_are_independent_of_partitioning(rows):
    pdf = rows.toPandas()

    moments_by_split = compute_grouped_moments(
        rows.repartition(70), FEATURES, ["split"]
    )

    for split, split_pdf in pdf.groupby("split"):
        moments = moments_by_split[(split,)]
        assert moments.count == len(split_pdf)
        np.testing.assert_allclose(moments.mean, split_pdf[FEATURES].mean())
        covariance = split_pdf[FEATURES].cov(ddof=0)
        np.testing.assert_allclose(
            moments.scatter / moments.count, covariance, atol=1e-9
        )
        assert moments.correlation("a", "constant") is None


def test_ridge_penalty_applies_to_sum_of_squared_errors(table):
    train = table(f"x double, {LABEL} double", (1.0, 2.0), (2.0, 4.0), (3.0, 6.0))

    model = Ridge.fit(compute_moments(train, train.columns), ["x"], alpha=1)

    assert values(build_predictions(train, model), "prediction") == pytest.approx(
        [2.5, 4, 5.5]
    )


def test_ridge_matches_mllib(rows):
    moments = compute_moments(rows, [*FEATURES, LABEL])
    equivalent_penalty = 10 * moments.deviation[-1] / moments.count
    regression = LinearRegression(
        labelCol=LABEL, solver="normal", regParam=equivalent_penalty
    )
    varying_features = FEATURES[:3]

    model = Ridge.fit(moments, [*varying_features, "constant"], alpha=10)

    assembler = VectorAssembler(inputCols=varying_features, outputCol="features")
    mllib_model = regression.fit(assembler.transform(rows))
    np.testing.assert_allclose(model.weights, [*mllib_model.coefficients, 0], atol=1e-9)
    assert model.rmse(moments) == pytest.approx(
        mllib_model.summary.rootMeanSquaredError
    )


def test_no_test_split_leakage_into_scaling_fitting_or_tuning(rows):
    is_test = col("split") == "test"
    corrupted_df = rows.withColumns(
        {name: when(is_test, 1e9).otherwise(col(name)) for name in ("a", LABEL)}
    )

    baseline_model = tune_ridge(rows)
    corrupted_model = tune_ridge(corrupted_df)

    assert baseline_model.alpha == corrupted_model.alpha
    np.testing.assert_allclose(baseline_model.weights, corrupted_model.weights)


def test_tuning_breaks_ties_with_smallest_alpha(rows):
    assert (
        tune_ridge(rows.select("split", "constant", LABEL), [10, 0.1, 1]).alpha == 0.1
    )


@pytest.mark.parametrize("split", ["train", "validation"])
def test_tuning_raises_error_naming_empty_split(rows, split):
    with pytest.raises(EmptySplitError, match=split):
        tune_ridge(rows.where(col("split") != split))


def test_pickled_model_predicts_without_importing_package(rows, tmp_path):
    model = tune_ridge(rows)
    pickled_task = cloudpickle.dumps(
        functools.partial(model.predict, model.scaler.mean)
    )
    script = "import pickle, sys; sys.modules['downfield'] = None; "
    script += "print(pickle.load(sys.stdin.buffer)())"

    output = subprocess.check_output(
        [sys.executable, "-c", script], input=pickled_task, cwd=tmp_path
    )

    assert float(output) == pytest.approx(model.intercept)


def test_permutation_importance_is_unbiased_with_small_blocks(rows):
    model, pdf = tune_ridge(rows), rows.toPandas()
    contribution = pdf.a * model.weights[0]
    residuals = pdf[LABEL] - model.predict(pdf[FEATURES].to_numpy())
    expected = (
        2
        * np.cov(contribution, contribution + residuals, ddof=0)[0, 1]
        / pdf[LABEL].var(ddof=0)
    )

    result = permutation_importance(rows, model, repeats=20, block_rows=10)

    assert result.where("feature = 'a'").first().importance == pytest.approx(
        expected, rel=0.03
    )


def test_permutation_importance_finds_informative_feature_and_is_deterministic(rows):
    model = tune_ridge(rows.drop("a_minus_b"))

    result = permutation_importance(rows, model)

    importance = dict(result.select("feature", "importance").collect())
    assert importance["a"] > 1
    assert abs(importance["noise"]) < 0.01
    assert importance["constant"] == 0
    assert_same_rows(permutation_importance(rows.repartition(3), model), result)


def test_permutation_importance_is_null_for_constant_label(rows):
    result = permutation_importance(rows.withColumn(LABEL, lit(0.1)), tune_ridge(rows))

    assert set(result.select("baseline_r2", "importance").collect()) == {(None, None)}


def test_bootstrap_is_independent_of_partitioning(rows):
    predictions = build_predictions(filter_by_split(rows, "test"), tune_ridge(rows))

    assert_same_rows(
        bootstrap_errors(predictions), bootstrap_errors(predictions.repartition(3))
    )


@pytest.mark.parametrize("outcome", [False, True])
def test_logistic_probability_is_zero_or_one_for_single_class_label(rows, outcome):
    probability = fit_logistic_probability(
        rows.withColumn("is_big", lit(outcome)), "is_big"
    )

    assert set(rows.select(probability).collect()) == {(float(outcome),)}


def test_regression_metrics(table):
    varying_label_metrics = compute_regression_metrics(
        table(PREDICTION_SCHEMA, (1.0, 1.0), (2.0, 2.0), (3.0, 5.0))
    ).first()
    constant_label_metrics = compute_regression_metrics(
        table(PREDICTION_SCHEMA, (0.1, 1.0), (0.1, 2.0), (0.1, 3.0))
    ).first()

    assert tuple(varying_label_metrics) == pytest.approx((3, 2 / 3, (4 / 3) ** 0.5, -1))
    assert constant_label_metrics.r2 is None


def test_prediction_interval_is_null_for_band_without_held_out_rows(table):
    result = add_prediction_intervals(
        table(PREDICTION_SCHEMA, (0.0, -2.0), (0.0, 99.0)),
        table(PREDICTION_SCHEMA, (4.0, 1.0)),
    )

    assert sorted(result.select("band", "lower_points").collect()) == [
        (0, 1.0),
        (3, None),
    ]


def test_constant_actuals_yield_one_bin_and_null_rank_correlation(table):
    predictions = table(
        f"stat_id long, week int, {PREDICTION_SCHEMA}",
        (1, 1, 0.3, 1.0),
        (2, 1, 0.3, 9.0),
    )

    assert binned_comparison(predictions, 20).collect() == [
        (0, 0, 2, 0.3, 5.0, 0.3, 0.3)
    ]
    assert ranking_metrics(predictions, ["week"], top=1).collect() == [(1, 2, None, 0)]
