"""Residual distributions per model. Most functions scan `pairs` twice, so materialize it first."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from fleetlife.functions import errors
from fleetlife.operators.groups import join_group_facts
from fleetlife.operators.quantiles import approx_quantiles
from fleetlife.sources.scratch import materialize

BINS = 30
POINTS = 200

# Beyond this many bandwidths, a Gaussian kernel is below 1e-31 of its peak and can be ignored.
_KERNEL_CUTOFF = 12
# This grid resolution keeps the binning error within 1% of the exact density's peak.
_KNOTS_PER_BANDWIDTH = 32


def residual_histogram(pairs: DataFrame, bins: int = BINS) -> DataFrame:
    """Count each model's residuals in equal-width bins from minimum to maximum, including empty bins.

    The last bin includes its upper edge. If all residuals are equal, the range is widened by 0.5
    on each side.
    """
    residuals = _with_residual(pairs)
    bounds = _summarize_residuals(residuals).selectExpr(
        "model", "lo - if(lo = hi, 0.5D, 0) AS lo", "hi + if(lo = hi, 0.5D, 0) AS hi"
    )

    def build_edge_expr(index: str) -> str:
        return f"if({index} = {bins}, hi, lo + ({index}) * ((hi - lo) / {bins}))"

    # Floating-point division can be off by one bin at an edge, so correct against the actual edges.
    corrected_bin = f"guess + 1 - int(residual < {build_edge_expr('guess')}) + int(residual >= {build_edge_expr('guess + 1')})"
    bin_counts = (
        join_group_facts(residuals, bounds, ["model"])
        .selectExpr("*", f"int(try_divide(residual - lo, hi - lo) * {bins}) AS guess")
        .groupBy("model", expr(f"least({corrected_bin}, {bins}) AS bin"))
        .count()
    )
    return (
        bounds.selectExpr("*", f"explode(sequence(1, {bins})) AS bin")
        .join(bin_counts, ["model", "bin"], "left")
        .selectExpr(
            "model",
            "bin",
            f"{build_edge_expr('bin - 1')} AS low_edge",
            f"{build_edge_expr('bin')} AS high_edge",
            "zeroifnull(count) AS n",
        )
    )


def residual_density(
    pairs: DataFrame, points: int = POINTS, bins: int = BINS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate (KDE) at evenly spaced points, with Scott's bandwidth.

    `frequency` is the density scaled to match a histogram with `bins` bins. Models with fewer than
    two distinct residuals are omitted.
    """
    residuals = _with_residual(pairs)
    kde_params = _summarize_residuals(residuals).filter("lo < hi")
    weighted_residuals = join_group_facts(residuals, kde_params, ["model"]).withColumn(
        "mass", lit(1.0)
    )
    return _apply_kernel_smoothing(weighted_residuals, kde_params, points).selectExpr(
        "model",
        "point",
        "x",
        "density",
        f"density * n * (hi - lo) / {bins} AS frequency",
    )


def approx_residual_density(pairs: DataFrame, points: int = POINTS) -> DataFrame:
    """Approximate `residual_density` with linear binning, at a cost of two additions per pair.

    Each residual's weight is split between the two nearest knots of a fine grid, and kernels are
    evaluated only for the knots.
    """
    residuals = _with_residual(pairs)
    kde_params = _summarize_residuals(residuals).filter("lo < hi")
    knot_spacing = f"(h / {_KNOTS_PER_BANDWIDTH})"
    weighted_knots = (
        join_group_facts(residuals, kde_params, ["model"])
        .selectExpr("*", f"(residual - lo) / {knot_spacing} AS place")
        .selectExpr("*", "explode(array(floor(place), floor(place) + 1)) AS knot")
        .groupBy("model", "lo", "hi", "h", "knot")
        .agg(expr("sum(1 - abs(place - knot)) AS mass"))
        .selectExpr("*", f"lo + knot * {knot_spacing} AS residual")
    )
    return _apply_kernel_smoothing(weighted_knots, kde_params, points).select(
        "model", "point", "x", "n", "density"
    )


def approx_error_quantiles(
    pairs: DataFrame, percentiles: Sequence[int] = (50, 80, 90, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of each model's absolute error, for use as forecast safety margins."""
    abs_errors = pairs.select("model", errors.abs_error().alias("abs_error"))
    return approx_quantiles(abs_errors, ["model"], "abs_error", percentiles)


def _with_residual(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("residual", errors.residual())


def _summarize_residuals(residuals: DataFrame) -> DataFrame:
    return materialize(
        residuals.groupBy("model").agg(
            expr("count(*) AS n"),
            expr("min(residual) AS lo"),
            expr("max(residual) AS hi"),
            expr("stddev_samp(residual) * pow(count(*), -0.2D) AS h"),
        )
    )


def _apply_kernel_smoothing(
    weighted_residuals: DataFrame, kde_params: DataFrame, points: int
) -> DataFrame:
    """Compute the density at each grid point from the `mass`-weighted kernels within the cutoff."""
    step = f"((hi - lo) / {points - 1})"
    x = f"if(point = {points}, hi, lo + (point - 1) * {step})"
    first_point = (
        f"greatest(1, floor((residual - lo - {_KERNEL_CUTOFF} * h) / {step}) + 1)"
    )
    last_point = (
        f"least({points}, ceil((residual - lo + {_KERNEL_CUTOFF} * h) / {step}) + 1)"
    )
    kernel_sums = (
        weighted_residuals.selectExpr(
            "*", f"explode(sequence(int({first_point}), int({last_point}))) AS point"
        )
        .selectExpr("model", "point", "mass", f"({x} - residual) / h AS z")
        .groupBy("model", "point")
        .agg(expr("sum(mass * exp(-z * z / 2)) AS total"))
    )
    return (
        kde_params.selectExpr("*", f"explode(sequence(1, {points})) AS point")
        .join(kernel_sums, ["model", "point"], "left")
        .withColumns(
            {
                "x": expr(x),
                "density": expr("zeroifnull(total) / (n * h)") / math.sqrt(math.tau),
            }
        )
    )
