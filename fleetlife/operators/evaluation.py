"""Error metrics over evaluation *pairs*: rows with `model`, the cycle key, `true_rul` and `pred_rul`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
)

from fleetlife.functions import errors
from fleetlife.functions.numeric import is_finite
from fleetlife.operators.cycles import (
    get_current_cycles,
    get_distinct_cycle_keys,
    has_cycle_key,
)
from fleetlife.operators.groups import (
    join_group_facts,
    deduplicate_by_version,
    get_top_k_per_group,
)
from fleetlife.operators.labels import with_rul
from fleetlife.operators.ordering import with_rank
from fleetlife.operators.splits import ticket
from fleetlife.schema import CHANNELS, SEED, cycle_key, engine_key
from fleetlife.sources.scratch import materialize


def get_latest_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return the latest forecast per model and cycle if it is finite, with no fallback to older ones."""
    key = ["model", "unit", "time"]
    latest = deduplicate_by_version(
        forecast_log.filter(has_cycle_key()), key, "forecast_id"
    )
    return latest.filter(is_finite("predicted_rul")).select(*key, "predicted_rul")


def join_forecasts_to_failures(
    forecasts: DataFrame, failure_log: DataFrame
) -> DataFrame:
    """Build evaluation pairs by joining forecasts to the labelled cycles of engines that have since failed."""
    labels = with_rul(get_distinct_cycle_keys(failure_log), failure_log)
    return forecasts.join(labels, ["unit", "time"]).selectExpr(
        "model", "unit", "time", "rul AS true_rul", "predicted_rul AS pred_rul"
    )


def to_evaluation_pairs(labelled_predictions: DataFrame, model: str) -> DataFrame:
    """Convert one model's predictions to evaluation pairs, dropping rows with a null `true_rul`."""
    return labelled_predictions.filter("true_rul IS NOT NULL").select(
        lit(model).alias("model"),
        *cycle_key(labelled_predictions),
        "true_rul",
        col("predicted_rul").alias("pred_rul"),
    )


def row_errors(pairs: DataFrame) -> DataFrame:
    """Add each pair's errors and the identity line's endpoints for a predicted-vs-actual plot."""
    return join_group_facts(pairs, _compute_rul_range(pairs), ["model"]).select(
        *pairs.columns,
        errors.residual().alias("residual"),
        errors.abs_error().alias("abs_error"),
        "line_min",
        "line_max",
    )


def regression_metrics(pairs: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Compute the row count, MAE, RMSE and R-squared per group."""
    return pairs.groupBy(*by).agg(
        count("*").alias("n"),
        errors.mae().alias("mae"),
        errors.rmse().alias("rmse"),
        errors.r2().alias("r2"),
    )


def compute_unit_errors(pairs: DataFrame) -> DataFrame:
    """Compute the row count and mean absolute error per model and engine."""
    return pairs.groupBy("model", *engine_key(pairs)).agg(
        count("*").alias("n"), errors.mae().alias("mae")
    )


def rank_units(pairs: DataFrame) -> DataFrame:
    """Return `compute_unit_errors` with `rank` by ascending MAE and each model's engine count as `group_size`."""
    # Materialize the means so that retried tasks see the same values; recomputing can change the last digit.
    return with_rank(
        materialize(compute_unit_errors(pairs)), ["model"], ["mae", *engine_key(pairs)]
    )


def select_representative_units(ranking: DataFrame) -> DataFrame:
    """Select each model's best, median and worst engine from `rank_units`. An engine can have several roles."""
    role_ranks_sql = "stack(3, 'low', 1L, 'medium', group_size div 2 + 1, 'high', group_size) AS (role, place)"
    return (
        ranking.selectExpr("*", role_ranks_sql)
        .filter("rank = place")
        .select("model", "role", *engine_key(ranking), "rank", "mae")
    )


def build_rul_timelines(pairs: DataFrame, ranking: DataFrame) -> DataFrame:
    """Return the pairs for the engines from `select_representative_units`, once per role."""
    join_key = ["model", *engine_key(pairs)]
    unit_roles = (
        select_representative_units(ranking)
        .groupBy(join_key)
        .agg(collect_list("role").alias("roles"))
    )
    return join_group_facts(pairs, unit_roles, join_key).select(
        "model",
        explode("roles").alias("role"),
        *cycle_key(pairs),
        "true_rul",
        "pred_rul",
    )


def compute_error_by_horizon(pairs: DataFrame, bin_width: int = 10) -> DataFrame:
    """Compute error and bias per model, with true RUL grouped into bins of `bin_width` cycles."""
    bin_start = col("true_rul") - pmod("true_rul", bin_width)
    return pairs.groupBy("model", bin_start.alias("rul_from")).agg(
        count("*").alias("n"),
        count_distinct(*engine_key(pairs)).alias("units"),
        avg("true_rul").alias("mean_true"),
        avg("pred_rul").alias("mean_pred"),
        errors.mae().alias("mae"),
        errors.overestimate_count().alias("overestimated"),
    )


def compare_models(pairs: DataFrame) -> DataFrame:
    """Compare models pairwise on the cycles that both scored.

    Each cycle has at most one row per model, so the collected list is bounded by the number of models.
    """
    model_errors = sort_array(
        collect_list(struct("model", errors.abs_error().alias("error")))
    )
    comparisons = (
        pairs.groupBy(cycle_key(pairs))
        .agg(model_errors.alias("entries"))
        .selectExpr("*", "posexplode(entries) AS (place, a)")
        .selectExpr("*", "explode(slice(entries, place + 2, size(entries))) AS b")
    )
    return comparisons.groupBy(
        col("a.model").alias("model_a"), col("b.model").alias("model_b")
    ).agg(
        count("*").alias("n"),
        count_distinct(*engine_key(pairs)).alias("units"),
        expr("avg(a.error) AS mae_a"),
        expr("avg(b.error) AS mae_b"),
        expr("count_if(a.error < b.error) AS wins_a"),
        expr("count_if(b.error < a.error) AS wins_b"),
    )


def find_worst_cycles(
    pairs: DataFrame, deliveries: DataFrame, top_k: int = 100
) -> DataFrame:
    """Return each model's `top_k` cycles by absolute error, with their current readings."""
    key = cycle_key(pairs)
    pair_errors = pairs.withColumn("abs_error", errors.abs_error())
    top_errors = materialize(
        get_top_k_per_group(pair_errors, ["model"], [desc("abs_error"), *key], top_k)
    )
    readings = get_current_cycles(
        deliveries.join(top_errors.select(key), key, "left_semi")
    )
    return top_errors.join(readings, key).select(
        "model", "rank", *key, "true_rul", "pred_rul", "abs_error", *CHANNELS
    )


def sample_pairs(
    pairs: DataFrame, sample_size: int = 1000, seed: int = SEED
) -> DataFrame:
    """Return a deterministic uniform sample per model, with the count and true RUL range of all its pairs."""
    with_sample_key = pairs.withColumn(
        "ticket", ticket(["model", *cycle_key(pairs)], seed)
    )
    return (
        get_top_k_per_group(with_sample_key, ["model"], ["ticket"], sample_size)
        .withColumnRenamed("rank", "slot")
        .join(_compute_rul_range(pairs), "model")
        .select(
            "model",
            "slot",
            *cycle_key(pairs),
            "true_rul",
            "pred_rul",
            "n",
            "line_min",
            "line_max",
        )
    )


def _compute_rul_range(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("model").agg(
        count("*").alias("n"),
        F.min("true_rul").alias("line_min"),
        F.max("true_rul").alias("line_max"),
    )
