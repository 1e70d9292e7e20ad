"""Model evaluation and explainability jobs.

Unless stated otherwise, jobs evaluate the tuned ridge model on the test seasons. If `model_path`
is given, the saved model is loaded instead of training a new one.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from downfield.columns import LABEL, MOMENTUM, POINTS, ROW_ID_COLUMNS, keep
from downfield.functions.calendar import TEST, TRAIN, VALIDATION
from downfield.functions.history import LAG_FEATURES, ROLLING_FEATURES, SPANS
from downfield.models.importance import permutation_importance
from downfield.models.network import Network
from downfield.models.network_training import train_network
from downfield.models.ridge import Ridge, compare_feature_sets, tune_ridge
from downfield.models.scoring import compute_regression_metrics, build_predictions
from downfield.models.store import load_model
from downfield.models.uncertainty import add_prediction_intervals, bootstrap_errors
from downfield.operators import diagnostics
from downfield.operators.feature_table import CONTEXT_FEATURES, USAGE_FEATURES
from downfield.operators.model_rows import get_feature_names, filter_by_split
from downfield.operators.ranking import top_k
from downfield.plans.recipes import DEFAULT_STUDY, StudyConfig
from downfield.runtime.literals import create_small_df
from downfield.runtime.workspace import materialize


def load_or_tune_ridge(df: DataFrame, model_path: str | None) -> Ridge:
    """Load the ridge model from `model_path`, or tune one on `df` if no path is given."""
    return (
        load_model(df.sparkSession, Ridge, model_path) if model_path else tune_ridge(df)
    )


def load_or_tune_model(df: DataFrame, model_path: str | None) -> Ridge | Network:
    """Like `load_or_tune_ridge`, but the saved model may also be a neural network."""
    spark = df.sparkSession
    return (
        load_model(spark, Ridge | Network, model_path) if model_path else tune_ridge(df)
    )


def _predict_with_ridge(df: DataFrame, model_path: str | None) -> DataFrame:
    return build_predictions(df, load_or_tune_ridge(df, model_path))


def _compare_forecasts(
    df: DataFrame, name: str, forecasts: dict[str, Column]
) -> DataFrame:
    """Compute regression metrics for each forecast and split in a single pass."""
    wide_df = df.withColumns(forecasts).withColumnRenamed(LABEL, "actual")
    predictions_df = wide_df.unpivot(
        ["split", "actual"], list(forecasts), name, "prediction"
    )
    return compute_regression_metrics(predictions_df, [name, "split"])


def baseline_metrics(
    spark: SparkSession, data_dir: str, *, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Compute per-split metrics for the naive baselines that any model should outperform."""
    df = study.stored_rows(spark, data_dir)
    (train_mean,) = filter_by_split(df, TRAIN).agg(avg(LABEL)).first()
    forecasts = {
        "train_mean": lit(train_mean).cast("double"),
        "last_game": col(POINTS),
        **{f"rolling_{span}": col(f"{POINTS}_rolling_{span}") for span in SPANS},
    }
    return _compare_forecasts(df, "forecast", forecasts)


def regression_metrics(
    spark: SparkSession, data_dir: str, *, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Compare MAE, RMSE and R2 for the ridge model and the neural network on each split."""
    df = study.stored_rows(spark, data_dir)
    models = {"ridge": tune_ridge(df), "mlp": train_network(filter_by_split(df, TRAIN))}
    return _compare_forecasts(
        df, "model", {name: model.prediction() for name, model in models.items()}
    )


def coefficient_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    study: StudyConfig = DEFAULT_STUDY,
    top: int = 20,
    model_path: str | None = None,
) -> DataFrame:
    """Return the top features by absolute coefficient, in points per train standard deviation."""
    model = load_or_tune_ridge(study.rows(spark, data_dir), model_path)
    abs_coefficients = zip(model.features, abs(model.coefficients), strict=True)
    coefficients_df = create_small_df(
        spark, abs_coefficients, "feature string, abs_coefficient double"
    )
    return top_k(coefficients_df, "abs_coefficient", top, tie_break="feature")


def ridge_permutation_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    study: StudyConfig = DEFAULT_STUDY,
    model_path: str | None = None,
) -> DataFrame:
    """Compute the drop in the ridge model's test R2 when each feature is permuted."""
    df = study.stored_rows(spark, data_dir)
    return permutation_importance(
        filter_by_split(df, TEST), load_or_tune_ridge(df, model_path)
    )


def mlp_feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    study: StudyConfig = DEFAULT_STUDY,
    model_path: str | None = None,
) -> DataFrame:
    """Compute the drop in the neural network's test R2 when each feature is permuted."""
    df = study.stored_rows(spark, data_dir)
    if model_path:
        network = load_model(spark, Network, model_path)
    else:
        network = train_network(filter_by_split(df, TRAIN))
    return permutation_importance(filter_by_split(df, TEST), network)


def mlp_permutation_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    study: StudyConfig = DEFAULT_STUDY,
    top: int = 15,
    model_path: str | None = None,
) -> DataFrame:
    """Return the neural network's top features by permutation importance (drop in test R2)."""
    importance_df = mlp_feature_importance(
        spark, data_dir, study=study, model_path=model_path
    )
    return top_k(importance_df, "importance", top, tie_break="feature")


def feature_group_ablation(
    spark: SparkSession, data_dir: str, *, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Retune the ridge model on the same rows without each feature group and report its metrics."""
    df = study.rows(spark, data_dir)
    features = get_feature_names(df)
    feature_groups = {
        "none": [],
        "context": CONTEXT_FEATURES,
        "current": [POINTS],
        "lags": [*LAG_FEATURES, MOMENTUM],
        "rolling": [*ROLLING_FEATURES, MOMENTUM],
        "opportunity": [name for name in features if name not in USAGE_FEATURES],
    }
    feature_sets = {
        group: [name for name in features if name not in excluded]
        for group, excluded in feature_groups.items()
    }
    metrics_df = compare_feature_sets(df, feature_sets)
    return metrics_df.withColumnRenamed("feature_set", "left_out").drop("train_rows")


def predicted_vs_actual(
    spark: SparkSession,
    data_dir: str,
    *,
    study: StudyConfig = DEFAULT_STUDY,
    bins: int = 20,
    model_path: str | None = None,
) -> DataFrame:
    """Return binned data for a plot of predicted vs. actual points."""
    predictions_df = _predict_with_ridge(study.stored_rows(spark, data_dir), model_path)
    return diagnostics.binned_comparison(filter_by_split(predictions_df, TEST), bins)


def ridge_calibration(
    spark: SparkSession,
    data_dir: str,
    *,
    study: StudyConfig = DEFAULT_STUDY,
    model_path: str | None = None,
) -> DataFrame:
    """Check calibration by comparing mean predicted and actual points per decile and split."""
    predictions_df = _predict_with_ridge(study.stored_rows(spark, data_dir), model_path)
    return diagnostics.decile_means(predictions_df)


def ranking_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    study: StudyConfig = DEFAULT_STUDY,
    top: int = 25,
    model_path: str | None = None,
) -> DataFrame:
    """Measure, per week, how well the model ranks receivers and how many of the actual top k it finds."""
    predictions_df = _predict_with_ridge(study.stored_rows(spark, data_dir), model_path)
    return diagnostics.ranking_metrics(
        filter_by_split(predictions_df, TEST), ["season", "week"], top
    )


def error_by_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    study: StudyConfig = DEFAULT_STUDY,
    model_path: str | None = None,
) -> DataFrame:
    """Compute bias and error magnitude by player, team and week number, and overall."""
    df = materialize(study.rows(spark, data_dir))
    predictions_df = build_predictions(
        filter_by_split(df, TEST), load_or_tune_ridge(df, model_path), keeping=["team"]
    )
    segments = {
        "player": col("player_id"),
        "team": col("team"),
        "week": col("week"),
        "all": lit("all"),
    }
    return diagnostics.segment_errors(predictions_df, segments)


def prediction_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    study: StudyConfig = DEFAULT_STUDY,
    coverage: float = 0.8,
    model_path: str | None = None,
) -> DataFrame:
    """Estimate an interval for each prediction from the validation residuals of similar predictions."""
    predictions_df = _predict_with_ridge(study.stored_rows(spark, data_dir), model_path)
    intervals_df = add_prediction_intervals(
        filter_by_split(predictions_df, TEST),
        filter_by_split(predictions_df, VALIDATION),
        coverage,
    )
    return keep(
        intervals_df,
        [
            *ROW_ID_COLUMNS,
            "band",
            "actual",
            "prediction",
            "lower_points",
            "upper_points",
        ],
    )


def metric_bootstrap_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    study: StudyConfig = DEFAULT_STUDY,
    model_path: str | None = None,
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for test MAE and MSE."""
    predictions_df = _predict_with_ridge(study.stored_rows(spark, data_dir), model_path)
    return bootstrap_errors(filter_by_split(predictions_df, TEST))
