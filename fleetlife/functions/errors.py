"""Regression error metrics over the `true_rul` and `pred_rul` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, sqrt, var_pop, when


def residual() -> Column:
    """Actual minus predicted RUL. A positive residual means that RUL was underestimated."""
    return expr("true_rul - pred_rul")


def abs_error() -> Column:
    """Absolute value of the residual."""
    return F.abs(residual())


def mae() -> Column:
    """Mean absolute error."""
    return avg(abs_error())


def baseline_mae(constant: Column) -> Column:
    """Mean absolute error of a baseline that always predicts `constant`."""
    return avg(F.abs(col("true_rul") - constant))


def mse() -> Column:
    """Mean squared error."""
    return avg(residual() * residual())


def rmse() -> Column:
    """Root mean squared error."""
    return sqrt(mse())


def r2() -> Column:
    """Coefficient of determination.

    Null for fewer than two rows. If `true_rul` is constant, it is 1 for a perfect fit and 0 otherwise.
    """
    return (
        when(count("true_rul") < 2, None)
        .when(
            F.min("true_rul") == F.max("true_rul"),
            (F.max(abs_error()) == 0).cast("double"),
        )
        .otherwise(1 - mse() / var_pop("true_rul"))
    )


def overestimate_count() -> Column:
    """Number of predictions that exceed the actual RUL."""
    return count_if(col("pred_rul") > col("true_rul"))
