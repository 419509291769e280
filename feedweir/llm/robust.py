"""Minimum covariance determinant (MCD) estimation for many groups at once, in pure Spark SQL.

Runs concentration steps (Rousseeuw and Van Driessen, 1999) from two deterministic initial
estimates, followed by the standard reweighting step. Every covariance matrix is regularized with
a unit ridge (Boudt, Rousseeuw, Vanduffel and Verdonck, 2020), so it stays invertible even if a
feature is constant in half of a group. Scale features so that 1 is the smallest meaningful
deviation.

Each step needs the moments of the half of each group closest to its centre. Rows are aggregated
into narrow distance bins, which are then accumulated in ascending order. A step therefore needs
only one aggregation over the rows, with map-side partial aggregation: a group's rows are never
sorted, moved to a single partition or sampled.
"""

import math
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    min_by,
    struct,
)

from feedweir.operators.joins import Lookup

_BINS_PER_LOG_UNIT = 32
_CONVERGENCE_TOLERANCE = 0.01
_REWEIGHTING_LEVEL = 0.975


def mcd_estimates(points: DataFrame, dims: int) -> Lookup:
    """Return each scope's robust ``centre``, row-major ``precision`` matrix and ``members`` count.

    ``points`` must have a ``scope`` column and a feature vector ``x``. It is scanned once per step,
    so it should be materialized. Iteration stops when no determinant drops by more than about 1%.
    """
    totals = points.groupBy("scope").agg(
        *_moment_aggregates(dims), _median(dims).alias("median")
    )
    initial_estimates = _estimate_from_moments(totals, dims).selectExpr(
        "scope",
        "bigint(n) AS members",
        "double('inf') AS log_det",
        f"""inline(array(
            struct(0 AS start, centre, precision),
            struct(1 AS start, median AS centre, {_identity_matrix_sql(dims)} AS precision)))""",
    )
    estimates = Lookup(initial_estimates, "scope")
    while True:
        estimates = Lookup(_concentration_step(points, estimates, dims), "scope")
        if estimates.rows.filter(
            f"log_det < before - {_CONVERGENCE_TOLERANCE}"
        ).isEmpty():
            break
    best_estimates = estimates.rows.groupBy("scope").agg(
        min_by(struct("*"), struct("log_det", "start")).alias("best")
    )
    raw_estimates = _estimate_from_moments(
        best_estimates.select("best.*"), dims, _consistency_factor(0.5, dims)
    )
    inliers = (
        Lookup(raw_estimates.select("scope", "members", "centre", "precision"), "scope")
        .join(points, "inner", stored=True)
        .filter(squared_distance(dims) <= chi_square_quantile(_REWEIGHTING_LEVEL, dims))
    )
    inlier_moments = inliers.groupBy("scope", "members").agg(*_moment_aggregates(dims))
    final_estimates = _estimate_from_moments(
        inlier_moments, dims, _consistency_factor(_REWEIGHTING_LEVEL, dims)
    )
    return Lookup(
        final_estimates.select("scope", "members", "centre", "precision"), "scope"
    )


def squared_distance(dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``x`` from ``centre`` under ``precision``."""
    terms = [
        f"{1 + (i < j)} * precision[{i * dims + j}]"
        f" * (x[{i}] - centre[{i}]) * (x[{j}] - centre[{j}])"
        for i, j in _upper_triangle_indices(dims)
    ]
    return expr(f"abs({' + '.join(terms)})")


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square inverse CDF with ``dof`` degrees of freedom by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    half = value / 2
    shapes = (dof / 2 + k for k in range(int(value) + 100))
    return sum(math.exp(a * math.log(half) - half - math.lgamma(a + 1)) for a in shapes)


def _consistency_factor(support_fraction: float, dims: int) -> float:
    """Return the covariance correction factor for normal data trimmed to ``support_fraction``."""
    return support_fraction / _chi_square_cdf(
        chi_square_quantile(support_fraction, dims), dims + 2
    )


def _concentration_step(points: DataFrame, estimates: Lookup, dims: int) -> DataFrame:
    """Re-estimate from the closest half of each scope, giving the boundary bin partial weight."""
    group_keys = ["scope", "start", "members", "before"]
    distance_bin = floor(_BINS_PER_LOG_UNIT * log1p(squared_distance(dims))).alias(
        "ring"
    )
    joined = estimates.join(points, "inner", stored=True).withColumn(
        "before", col("log_det")
    )
    bins = joined.groupBy(*group_keys, distance_bin).agg(*_moment_aggregates(dims))
    n_preceding = F.sum("n").over(
        Window.partitionBy("scope", "start").orderBy("ring")
    ) - col("n")
    n_remaining = floor((col("members") + dims + 1) / 2) - n_preceding
    weighted_bins = bins.withColumn(
        "share", least(lit(1), greatest(lit(0), n_remaining / col("n")))
    )
    sums = [expr(f"sum(share * {name}) AS {name}") for name in _moment_terms(dims)]
    return _estimate_from_moments(weighted_bins.groupBy(*group_keys).agg(*sums), dims)


def _upper_triangle_indices(dims: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dims), 2))


def _moment_terms(dims: int) -> dict[str, str]:
    first_order = {f"s{i}": f"x[{i}]" for i in range(dims)}
    return {
        "n": "1D",
        **first_order,
        **{f"s{i}_{j}": f"x[{i}] * x[{j}]" for i, j in _upper_triangle_indices(dims)},
    }


def _moment_aggregates(dims: int) -> list[Column]:
    return [
        expr(f"sum({term}) AS {name}") for name, term in _moment_terms(dims).items()
    ]


def _median(dims: int) -> Column:
    """Compute each feature's median over quantized values to keep the aggregation state small."""
    return array(*[expr(f"median(rint(4 * x[{i}])) / 4") for i in range(dims)])


def _identity_matrix_sql(dims: int) -> str:
    return f"array({', '.join(f'{int(i == j)}D' for i, j in product(range(dims), repeat=2))})"


def _estimate_from_moments(
    moments: DataFrame, dims: int, correction: float = 1.0
) -> DataFrame:
    """Add ``centre``, ``precision`` and ``log_det`` columns computed from the moments.

    Applying the sweep operator to every pivot of the covariance matrix yields its negated inverse,
    and the product of the pivots is the determinant.
    """
    centre = ", ".join(f"s{i} / n" for i in range(dims))
    covariance = ", ".join(
        f"{correction}D * (s{min(i, j)}_{max(i, j)} - s{i} * s{j} / n) / n + {int(i == j)}"
        for i, j in product(range(dims), repeat=2)
    )
    row = f"int(at div {dims})"
    column = f"at % {dims}"
    pivot = f"m.cells[k * {dims + 1}]"
    sweep_sql = f"""aggregate(
        sequence(0, {dims - 1}),
        struct(array({covariance}) AS cells, 0D AS log_det),
        (m, k) -> struct(
            transform(m.cells, (cell, at) -> CASE
                WHEN {row} = k AND {column} = k THEN -1 / cell
                WHEN {row} = k OR {column} = k THEN cell / {pivot}
                ELSE cell - m.cells[{row} * {dims} + k] * m.cells[k * {dims} + {column}] / {pivot}
            END) AS cells,
            m.log_det + ln({pivot}) AS log_det))"""
    estimate_columns = {
        "centre": expr(f"array({centre})"),
        "precision": expr("transform(swept.cells, cell -> -cell)"),
        "log_det": col("swept.log_det"),
    }
    return (
        moments.withColumn("swept", expr(sweep_sql))
        .withColumns(estimate_columns)
        .drop("swept")
    )
