"""Predict fares per vendor as a base fare plus a distance rate, using regression that is robust to outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drawlake.operators.joins import join_lookup
from drawlake.scratch import materialize

MAX_DISTANCE = 200
HOLD_OUT_ONE_IN = 5

# Distance and fare are bucketed into log-scale bins about 1% wide.
_BINS_PER_LOG_UNIT = 100


def fit_tariffs(trips: DataFrame, min_trips: int = 12) -> DataFrame:
    """Fit a `base_fare` and `rate` for each vendor with at least `min_trips` trips, plus a `pooled` fallback row.

    Uses Tukey's resistant line: the slope connects the medians of the shortest and longest thirds of the
    trips, and the intercept is the median residual. The fit runs on binned counts, so the work per
    vendor doesn't grow with its trip count or depend on row order.
    """
    bins_df = trips.groupBy(
        "vendor_id",
        _log_bin_center("trip_distance").alias("x"),
        _log_bin_center("fare_amount").alias("y"),
    ).count()
    pooled_df = (
        bins_df.groupBy("x", "y")
        .agg(F.sum("count").alias("count"))
        .withColumn("pooled", F.lit(True))
    )
    bins_df = bins_df.withColumn("pooled", F.lit(False)).unionByName(
        pooled_df, allowMissingColumns=True
    )

    def quantile(value: Column, q: float = 0.5) -> Column:
        return F.percentile(value, q, F.col("count"))

    tariff_window = Window.partitionBy("pooled", "vendor_id")
    x, y = F.col("x"), F.col("y")
    terciles_df = bins_df.withColumns(
        {
            "short": x <= quantile(x, 1 / 3).over(tariff_window),
            "long": x >= quantile(x, 2 / 3).over(tariff_window),
        }
    )

    def median_diff(value: Column) -> Column:
        upper, lower = (
            quantile(F.when(F.col(tercile), value)).over(tariff_window)
            for tercile in ("long", "short")
        )
        return upper - lower

    return (
        terciles_df.withColumn(
            "rate", F.zeroifnull(F.try_divide(median_diff(y), median_diff(x)))
        )
        .groupBy("pooled", "vendor_id", "rate")
        .agg(
            quantile(y - F.col("rate") * x).alias("base_fare"),
            F.sum("count").alias("trips"),
        )
        .filter(F.col("pooled") | (F.col("trips") >= min_trips))
    )


def predict_fares(trips: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Add `predicted_fare` via a null-safe join on vendor. Vendors without a tariff fall back to the pooled one."""
    fallback = tariffs.filter("pooled").first() or {"base_fare": 0.0, "rate": 0.0}
    join_keys = {
        "_unknown": F.isnull("vendor_id"),
        "_vendor": F.zeroifnull("vendor_id"),
    }
    vendor_tariffs_df = (
        tariffs.filter(~F.col("pooled"))
        .withColumns(join_keys)
        .select(*join_keys, "base_fare", "rate")
    )
    base_fare, rate = (
        F.coalesce(name, F.lit(fallback[name])) for name in ("base_fare", "rate")
    )
    fare = F.greatest(base_fare + rate * F.col("trip_distance"), F.lit(0.0))
    joined_df = join_lookup(
        trips.withColumns(join_keys), vendor_tariffs_df, list(join_keys), "left"
    )
    return joined_df.select(*trips.columns, fare.alias("predicted_fare"))


def predict_held_out(trips: DataFrame) -> DataFrame:
    """Predict fares for trips with a null fare and a one-in-five holdout set, training on the remaining trips."""
    distance = F.col("trip_distance")
    fare = F.col("fare_amount")
    valid_df = trips.filter(
        F.col("trip_id").isNotNull() & (distance > 0) & (distance <= MAX_DISTANCE)
    ).distinct()
    is_held_out = (F.col("trip_id") % HOLD_OUT_ONE_IN == 0) | fare.isNull()
    train_df = valid_df.filter(~is_held_out & (fare > 0) & (fare < float("inf")))
    return predict_fares(
        valid_df.filter(is_held_out), materialize(fit_tariffs(train_df))
    )


def _log_bin_center(column: str) -> Column:
    return F.exp(
        (F.floor(F.log(column) * _BINS_PER_LOG_UNIT) + 0.5) / _BINS_PER_LOG_UNIT
    )
