"""MLlib models: gradient-boosted trees for points, logistic regression for big-game probability."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, exp, lit

from downfield.columns import LABEL
from downfield.functions.calendar import TRAIN
from downfield.functions.numeric import weighted_sum
from downfield.models.scaling import EmptySplitError
from downfield.operators.model_rows import get_feature_names


def _build_assembler(train_df: DataFrame) -> VectorAssembler:
    if train_df.isEmpty():
        raise EmptySplitError(TRAIN)
    return VectorAssembler(inputCols=get_feature_names(train_df), outputCol="features")


def train_boosted_trees(
    train_df: DataFrame,
    num_trees: int = 12,
    max_depth: int = 3,
    learning_rate: float = 0.2,
) -> PipelineModel:
    """Train gradient-boosted trees with squared-error loss. The model adds a `prediction` column.

    Each level of each tree requires a pass over the data. Next-game points are so noisy that more
    or deeper trees than the defaults barely lower the validation error.
    """
    regressor = GBTRegressor(
        labelCol=LABEL,
        lossType="squared",
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=learning_rate,
        minInstancesPerNode=20,
        seed=0,
    )
    return Pipeline(stages=[_build_assembler(train_df), regressor]).fit(train_df)


def fit_logistic_probability(
    train_df: DataFrame, label_col: str, reg_param: float = 0.01
) -> Column:
    """Fit a logistic regression on a boolean label and return the probability as an expression.

    The intercept is not regularised, so the mean probability equals the training positive rate.
    """
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    label = col(label_col).cast("double").alias("label", metadata=label_metadata)
    examples = _build_assembler(train_df).transform(train_df).select("features", label)
    (positive_rate,) = examples.agg(avg("label")).first()
    if positive_rate in (0, 1):
        return lit(positive_rate)
    model = LogisticRegression(family="binomial", regParam=reg_param, tol=1e-4).fit(
        examples
    )
    log_odds = weighted_sum(
        get_feature_names(train_df), model.coefficients.toArray(), model.intercept
    )
    return 1 / (1 + exp(-log_odds))
