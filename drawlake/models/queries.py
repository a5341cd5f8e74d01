"""Queries that train and apply the models on the extracts in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drawlake.models.backtest import backtest
from drawlake.models.fares import predict_held_out
from drawlake.models.faults import fault_clusters
from drawlake.models.rule_changes import infer_rules
from drawlake.sources.datasets import load


def trip_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fares for trips with a null fare and for a one-in-five holdout set."""
    return predict_held_out(load(spark, data_dir, "taxi_trips")).drop(
        "store_and_fwd_flag"
    )


def file_fault_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group uploads into four clusters by their rates of invalid dates, invalid numbers and missing multipliers."""
    return fault_clusters(load(spark, data_dir, "draw_lines"))


def draw_predictability_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether predictions from earlier draws beat chance on later ones, for each game and model."""
    return backtest(
        load(spark, data_dir, "stored_draws"), load(spark, data_dir, "game_rules")
    )


def rule_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer rule periods for games without rules, and for a holdout set of games for validation."""
    return infer_rules(
        load(spark, data_dir, "stored_draws"), load(spark, data_dir, "game_rules")
    )
