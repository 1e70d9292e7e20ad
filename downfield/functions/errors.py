"""Regression metrics that compare a `prediction` column with an `actual` column."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, var_pop, when


def prediction_error() -> Column:
    """Return the signed error per row: prediction minus actual."""
    return col("prediction") - col("actual")


def squared_error() -> Column:
    """Return the squared error per row."""
    return prediction_error() * prediction_error()


def row_count() -> Column:
    """Return the number of rows evaluated."""
    return count("*").alias("row_count")


def bias() -> Column:
    """Return the mean error, which is positive when the model overpredicts."""
    return avg(prediction_error()).alias("bias")


def mae() -> Column:
    """Return the mean absolute error."""
    return avg(F.abs(prediction_error())).alias("mae")


def rmse() -> Column:
    """Return the root mean squared error."""
    return sqrt(avg(squared_error())).alias("rmse")


def r2() -> Column:
    """Return the coefficient of determination (R-squared), or null if `actual` is constant."""
    unexplained_ratio = try_divide(avg(squared_error()), var_pop("actual"))
    return when(F.min("actual") < F.max("actual"), 1 - unexplained_ratio).alias("r2")
