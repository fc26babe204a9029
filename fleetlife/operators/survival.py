"""Survival analysis based only on engine age."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from fleetlife.operators.labels import get_last_times
from fleetlife.operators.ordering import with_running_totals


def estimate_survival_curve(
    failure_log: DataFrame, service_log: DataFrame
) -> DataFrame:
    """Compute the Kaplan-Meier estimate at each observed failure age.

    Engines in `service_log` are right-censored: they count as at risk through their last cycle.
    """
    engines = (
        get_last_times(failure_log)
        .withColumn("has_failed", lit(True))
        .unionByName(get_last_times(service_log).withColumn("has_failed", lit(False)))
    )
    counts_by_age = engines.groupBy(col("last_time").alias("age")).agg(
        count("*").alias("ended"), count_if("has_failed").alias("failed")
    )
    # Compute the cumulative product as a sum of logs. log(0) is null, which can occur only at the maximum age.
    log_survival_terms = (
        with_running_totals(counts_by_age, [], ["age"], {"ended": "sum"})
        .filter("failed > 0")
        .selectExpr("age", "ended_overall - ended_before AS at_risk", "failed")
        .selectExpr("*", "log1p(-failed / at_risk) AS step")
    )
    return with_running_totals(
        log_survival_terms, [], ["age"], {"step": "sum"}
    ).selectExpr(
        "age", "at_risk", "failed", "zeroifnull(exp(step_before + step)) AS survival"
    )
