"""Infer rules for games that are missing from the rules table.

Segmentation generates candidate change points. Games with known rules provide the labels to train a
logistic regression, which classifies the remaining candidates.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drawlake.models.segmentation import GAINS, OUTLIER_LOG_PROB, TRAITS, segments
from drawlake.scratch import materialize

# A weekday counts as scheduled if it has at least this fraction of the most frequent weekday's draw days.
_WEEKDAY_SHARE = 0.3


def infer_rules(
    stored: DataFrame, rules: DataFrame, holdout_fraction: float = 0.2
) -> DataFrame:
    """Infer the rule periods of every game without rules, in the format of the rules table.

    A game's first period starts at its first draw; each later one has a `change_probability`. A fraction of
    the games with rules is excluded from training, also inferred, and flagged `held_out`. For these games,
    `listed_change` is the known change that a period matched, which helps estimate accuracy on the others.
    """
    has_rules = F.col("changes").isNotNull()
    nearby_changes = F.filter(
        "changes",
        lambda day: (day > F.col("near_after")) & (day <= F.col("near_until")),
    )
    is_candidate = F.col(GAINS[0]).isNotNull()
    labels = {
        "listed_change": F.when(is_candidate, F.get(nearby_changes, 0)),
        "held_out": has_rules
        & (F.pmod(F.xxhash64("game_id"), 1000) < 1000 * holdout_fraction),
    }
    labelled_df = materialize(
        segments(stored)
        .join(_get_known_changes(rules), "game_id", "left")
        .withColumns(labels)
    )

    is_train = has_rules & ~F.col("held_out")
    probability = F.when(
        is_candidate,
        _fit_change_classifier(labelled_df.filter(is_train & is_candidate)),
    )
    period_start = F.struct(
        "valid_from", probability.alias("change_probability"), "listed_change"
    )
    running_window = Window.partitionBy("game_id").orderBy("valid_from")
    period = F.max(F.when(~is_candidate | (probability >= 0.5), period_start)).over(
        running_window
    )
    return _summarize_segments(
        labelled_df.filter(~is_train).withColumn("period", period),
        ["game_id", "period", "held_out"],
    ).select(
        "game_id",
        "period.valid_from",
        "main_max",
        "bonus_max",
        "draw_weekdays",
        "draw_days",
        "period.change_probability",
        "period.listed_change",
        "held_out",
    )


def _get_known_changes(rules: DataFrame) -> DataFrame:
    """Return the dates on which the number ranges or draw weekdays changed, for each game with rules."""
    rule_values = F.struct(
        "main_max",
        "bonus_max",
        F.array_sort(F.array_distinct("draw_weekdays")).alias("weekdays"),
    )
    has_changed = rule_values != F.lag(rule_values).over(
        Window.partitionBy("game_id").orderBy("valid_from")
    )
    changes_df = rules.withColumn("change", F.when(has_changed, F.col("valid_from")))
    return changes_df.groupBy("game_id").agg(
        F.sort_array(F.collect_list("change")).alias("changes")
    )


def _build_features() -> list[Column]:
    gains = [F.greatest(name, F.lit(0.0)) for name in GAINS]
    return [F.log1p(gain) for gain in (*gains, sum(gains))]


def _fit_change_classifier(candidates: DataFrame) -> Column:
    """Fit the classifier and return a column expression for the probability that a candidate is a real change."""
    labelled_df = candidates.select(
        F.col("listed_change").isNotNull().cast("double").alias("label"), *GAINS
    )
    # One synthetic example per class keeps the model stable when few or no games have rules.
    synthetic_df = candidates.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double"), *(F.col("id") * 30.0 for _ in GAINS)
    )
    train_df = labelled_df.union(synthetic_df).select(
        "label", array_to_vector(F.array(*_build_features())).alias("features")
    )
    model = LogisticRegression(regParam=0.002, tol=1e-4).fit(train_df)
    log_odds = sum(
        weight * feature
        for weight, feature in zip(model.coefficients.tolist(), _build_features())
    )
    return 1 / (1 + F.exp(-log_odds - model.intercept))


def _summarize_segments(df: DataFrame, keys: list[str]) -> DataFrame:
    """Estimate the maximum-likelihood number ranges and the draw schedule for each group of segments."""
    counts_df = (
        df.unpivot(keys, list(TRAITS), "trait", "tally")
        .select(*keys, "trait", F.explode("tally").alias("value", "count"))
        .groupBy(*keys, "trait", "value")
        .agg(F.sum("count").alias("count"))
    )
    trait_window = Window.partitionBy(*keys, "trait")
    in_range = F.sum("count").over(trait_window.orderBy("value"))
    scores = {
        "if_highest": (F.sum("count").over(trait_window) - in_range) * OUTLIER_LOG_PROB
        - in_range * F.log("value"),
        "is_usual": F.col("count")
        >= _WEEKDAY_SHARE * F.max("count").over(trait_window),
    }

    def when_trait(trait: str, column: str) -> Column:
        return F.when(F.col("trait") == trait, F.col(column))

    return (
        counts_df.withColumns(scores)
        .groupBy(*keys)
        .agg(
            F.max_by("value", when_trait("main", "if_highest")).alias("main_max"),
            F.max_by("value", when_trait("bonus", "if_highest")).alias("bonus_max"),
            F.sort_array(
                F.collect_list(
                    F.when(F.col("is_usual"), when_trait("weekday", "value"))
                )
            ).alias("draw_weekdays"),
            F.sum(when_trait("weekday", "count")).cast("int").alias("draw_days"),
        )
    )
