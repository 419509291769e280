"""Detect faulty weather stations from anomalies in their readings."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    expr,
    floor,
    greatest,
    lit,
    mode,
    percentile_approx,
    pmod,
    to_date,
    when,
    zeroifnull,
)

from feedweir import views
from feedweir.cluster import materialize
from feedweir.functions.times import to_wall_clock_minutes
from feedweir.functions.values import safe_corr
from feedweir.operators.joins import Lookup
from feedweir.plans.feeds import PLACE

MEASURES = ("temperature", "humidity", "pressure")

# Chi-squared critical value for three degrees of freedom at p = 0.0001.
_OUTLIER_SQUARED_DISTANCE = 21.1
# Variance floor for each measure, since readings are integers.
_NOISE = 0.25
_SLOT_MINUTES = 180
_CELL_DEGREES = 5
_LONGITUDE_CELLS = 360 // _CELL_DEGREES


@dataclass(frozen=True)
class AnomalyThresholds:
    """Thresholds for flagging a station. Statistics need at least ``observations`` readings."""

    observations: int = 24
    missing_share: float = 0.5
    unusual_share: float = 0.04
    frozen_share: float = 0.5
    neighbours: int = 2
    agreement: float = 0.2
    offset_degrees: float = 15.0


def detect_faulty_stations(
    spark: SparkSession, data_dir: str, limits: AnomalyThresholds = AnomalyThresholds()
) -> DataFrame:
    """Run fault checks on every station and list the ``reasons`` it was flagged.

    - erratic: too many readings are outliers, by Mahalanobis distance, in the station's own joint
      distribution of temperature, humidity and pressure.
    - frozen: its temperature or humidity stays constant on too many days.
    - out_of_step: its temperature correlates poorly with its neighbours'.
    - offset: its mean temperature is far from the median of its region.
    - missing_temperature, missing_humidity, missing_pressure: most readings lack that measure.
    - too_few_readings: there is too little data for the first four checks. Without another reason,
      ``faulty`` is null and the ``status`` is undecided.

    A reading is scored on its non-null measures. A station's region is its five-degree grid cell
    and the eight adjacent cells, so it extends at least five degrees in every direction. A station
    is compared with the mean of its neighbours in that region, never pairwise.
    """
    observations = views.observations(spark, data_dir, *MEASURES, "lat", "lon")
    readings = materialize(observations)
    profiles = _robust_profiles(readings)
    scored = materialize(
        profiles.join(readings, stored=True).select(
            *views.OBSERVATION_KEY,
            *MEASURES,
            "region",
            expr("temperature - mean_temperature AS anomaly"),
            (_squared_mahalanobis_distance() > _OUTLIER_SQUARED_DISTANCE).alias(
                "unusual"
            ),
        )
    )
    stations = (
        _station_anomaly_stats(scored)
        .join(_regional_offset(profiles.rows), list(PLACE), "left")
        .join(_neighbour_correlation(scored), list(PLACE), "left")
        .fillna({"neighbours": 0})
    )
    enough_neighbours = col("neighbours") >= limits.neighbours
    checks = {
        "erratic": col("unusual_share") > limits.unusual_share,
        "frozen": col("frozen_share") > limits.frozen_share,
        "out_of_step": enough_neighbours & (col("agreement") < limits.agreement),
        "offset": enough_neighbours & (F.abs("offset_degrees") > limits.offset_degrees),
    }
    enough_readings = col("observations") >= limits.observations
    faults = [
        when(enough_readings & condition, name) for name, condition in checks.items()
    ]
    faults += [
        when(col(f"{m}_gaps") > limits.missing_share, f"missing_{m}") for m in MEASURES
    ]
    reasons = array_compact(array(*faults, when(~enough_readings, "too_few_readings")))
    faulty = when(coalesce(*faults).isNotNull(), True).when(enough_readings, False)
    status = when(faulty, "faulty").when(~faulty, "sound").otherwise("undecided")
    return stations.withColumns(
        {"reasons": reasons, "faulty": faulty, "status": status}
    )


def _robust_profiles(readings: DataFrame) -> Lookup:
    """Compute each station's ``region``, and its means and covariances excluding outliers.

    Frequent spikes would otherwise inflate the variance until they looked normal.
    """
    quartiles = readings.groupBy(*PLACE).agg(
        *[
            percentile_approx(col(m).cast("double"), [0.25, 0.75], 200).alias(f"{m}_q")
            for m in MEASURES
        ]
    )
    within_iqr_fences = " AND ".join(
        f"(abs({m} - ({m}_q[0] + {m}_q[1]) / 2) <= 2.5 * ({m}_q[1] - {m}_q[0] + 1)) IS NOT FALSE"
        for m in MEASURES
    )
    cell = _cell(
        floor((col("lat") + 180) / _CELL_DEGREES), floor(col("lon") / _CELL_DEGREES)
    )
    region = when(expr("abs(lat) <= 90 AND abs(lon) <= 180"), cell)
    inliers = {m: when(expr(within_iqr_fences), col(m)) for m in MEASURES}
    profiles = (
        Lookup(quartiles, *PLACE)
        .join(readings, stored=True)
        .withColumns(inliers)
        .groupBy(*PLACE)
        .agg(
            mode(region, deterministic=True).alias("region"),
            *[avg(m).alias(f"mean_{m}") for m in MEASURES],
            *[
                covar_pop(a, b).alias(f"{a}_{b}")
                for index, a in enumerate(MEASURES)
                for b in MEASURES[index:]
            ],
        )
    )
    return Lookup(profiles, *PLACE)


def _squared_mahalanobis_distance() -> Column:
    """Sum the squared standardised residuals of each measure given the preceding measures.

    A missing measure has zero residual and covariances, so the distance uses only the others.
    """
    residual = {m: zeroifnull(col(m) - col(f"mean_{m}")) for m in MEASURES}
    covariance = {
        (a, b): expr(f"IF({a} IS NULL OR {b} IS NULL, 0, zeroifnull({a}_{b}))")
        for index, a in enumerate(MEASURES)
        for b in MEASURES[index:]
    }
    for index, pivot in enumerate(MEASURES):
        covariance[pivot, pivot] = greatest(covariance[pivot, pivot], lit(_NOISE))
        for a in MEASURES[index + 1 :]:
            slope = covariance[pivot, a] / covariance[pivot, pivot]
            residual[a] -= slope * residual[pivot]
            for b in MEASURES[MEASURES.index(a) :]:
                covariance[a, b] -= slope * covariance[pivot, b]
    return sum(F.pow(residual[m], 2) / covariance[m, m] for m in MEASURES)


def _station_anomaly_stats(scored: DataFrame) -> DataFrame:
    # Humidity can legitimately stay at 100 all day.
    flatline_checks = (
        "IF(count(temperature) >= 6, min(temperature) = max(temperature), NULL)",
        "IF(count(humidity) >= 6, min(humidity) = nullif(max(humidity), 100), NULL)",
    )
    return (
        scored.groupBy(*PLACE, to_date("localtime"))
        .agg(
            count("*").alias("readings"),
            count_if("unusual").alias("unusual"),
            expr(f"int(greatest({', '.join(flatline_checks)})) AS frozen"),
            *[count(m).alias(m) for m in MEASURES],
        )
        .groupBy(*PLACE)
        .agg(
            F.sum("readings").alias("observations"),
            (F.sum("unusual") / F.sum("readings")).alias("unusual_share"),
            avg("frozen").alias("frozen_share"),
            *[(1 - F.sum(m) / F.sum("readings")).alias(f"{m}_gaps") for m in MEASURES],
        )
    )


def _cell(row: Column, column: Column) -> Column:
    """Return the grid cell id. Grid columns wrap around at the date line."""
    return row * _LONGITUDE_CELLS + pmod(column, lit(_LONGITUDE_CELLS))


def _replicate_to_adjacent_regions(rows: DataFrame) -> DataFrame:
    """Replicate each row to the regions of its own grid cell and the eight adjacent cells."""
    row = floor(col("region") / _LONGITUDE_CELLS)
    column = col("region")
    offsets = (-1, 0, 1)
    cells = array(
        *[_cell(row + north, column + east) for north in offsets for east in offsets]
    )
    return rows.filter("region IS NOT NULL").withColumn("region", explode(cells))


def _regional_offset(profiles: DataFrame) -> DataFrame:
    profiles = profiles.filter("mean_temperature IS NOT NULL")
    regions = (
        _replicate_to_adjacent_regions(profiles)
        .groupBy("region")
        .agg(
            (count("*") - 1).alias("neighbours"),
            percentile_approx("mean_temperature", 0.5).alias("usual"),
        )
    )
    region_lookup = Lookup(regions.filter("neighbours > 0"), "region")
    joined = region_lookup.join(profiles, "inner", stored=True)
    return joined.selectExpr(
        *PLACE, "neighbours", "mean_temperature - usual AS offset_degrees"
    )


def _neighbour_correlation(scored: DataFrame) -> DataFrame:
    """Correlate each station's temperature anomalies with the mean anomaly of its neighbours."""
    slots = materialize(
        scored.filter("NOT unusual AND region IS NOT NULL AND anomaly IS NOT NULL")
        .groupBy(
            *PLACE,
            "region",
            floor(to_wall_clock_minutes("localtime") / _SLOT_MINUTES).alias("slot"),
        )
        .agg(avg("anomaly").alias("own"))
    )
    totals = (
        _replicate_to_adjacent_regions(slots)
        .groupBy("region", "slot")
        .agg(F.sum("own").alias("total"), count("*").alias("places"))
    )
    return (
        Lookup(totals.filter("places > 1"), "region", "slot")
        .join(slots, "inner", stored=True)
        .withColumn("others", expr("(total - own) / (places - 1)"))
        .groupBy(*PLACE)
        .agg(safe_corr("own", "others").alias("agreement"))
    )
