"""Predict from user attributes which treated users exceed the control arm's mean CTR.

The model is additive. It starts from the mean label for the user's age decade, then fits each
remaining attribute to the residuals. Each step is an aggregate joined back to the distinct
attribute combinations, so any value can have an effect, regardless of cardinality or frequency.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.statistics import sample_mean
from feedgauge.operators.experiments import USER_ATTRIBUTES, Experiment
from feedgauge.operators.joins import null_safe_join
from feedgauge.operators.traits import aggregate_user_attributes
from feedgauge.session import materialize

FOLDS = 5

# Pseudo-count: shrinks an attribute's effect toward 0 as if this many more users had no effect.
SHRINKAGE_USERS = 10


def responder_scores(
    feed: DataFrame, experiment: Experiment, folds: int = FOLDS
) -> DataFrame:
    """Compute cross-validated scores for treated users: ``(user_id, fold, label, score)``.

    ``label`` is 1 if the user's CTR exceeds the control arm's mean; the result is empty if that
    mean is null. ``score`` is the out-of-fold probability of label 1 given gender, age decade,
    operating system and source. It defaults to 0.5 when there is no training data.
    """
    users = materialize(aggregate_user_attributes(feed, experiment))
    arm = F.col("exp_group")
    control_mean = (
        users.filter(arm == experiment.control).agg(sample_mean("ctr")).first()[0]
    )
    treated = users.filter(
        (arm == experiment.treatment) & F.lit(control_mean is not None)
    ).withColumns(
        {
            "fold": F.pmod("user_id", F.lit(folds)).cast("int"),
            "label": (F.col("ctr") > F.lit(control_mean)).cast("int"),
            "age": F.floor(F.col("age") / 10),
        }
    )
    segments = _add_residual_effect(
        _aggregate_training_folds(treated, folds), [], F.try_divide("missed", "users")
    )
    segments = _add_residual_effect(segments, ["age"], _age_decade_effect())
    for attribute in ("os", "source", "gender"):
        segments = _add_residual_effect(segments, [attribute], _attribute_effect())
    score = F.round(F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")), 9)
    scored = null_safe_join(treated, segments, ["fold", *USER_ATTRIBUTES])
    return scored.select("user_id", "fold", "label", score.alias("score"))


def _aggregate_training_folds(treated: DataFrame, folds: int) -> DataFrame:
    """Count out-of-fold ``users`` and ``positives`` per fold and attribute combination."""
    is_training = F.col("own_fold") != F.col("fold")
    return (
        treated.withColumnRenamed("fold", "own_fold")
        .withColumn("fold", F.explode(F.lit(list(range(folds)))))
        .groupBy("fold", *USER_ATTRIBUTES)
        .agg(
            F.count_if(is_training).alias("users"),
            F.count_if(is_training & (F.col("label") == 1)).alias("positives"),
        )
        .withColumn("score", F.lit(0.5))
    )


def _add_residual_effect(
    segments: DataFrame, attributes: Sequence[str], effect: Column
) -> DataFrame:
    """Add ``effect`` to ``score``, evaluating it on each group's residual sum, ``missed``."""
    keys = ["fold", *attributes]
    residuals = segments.groupBy(*keys).agg(
        F.sum("users").alias("users"),
        F.sum("positives").alias("positives"),
        F.sum(F.col("positives") - F.col("users") * F.col("score")).alias("missed"),
    )
    effects = residuals.select(*keys, F.coalesce(effect, F.lit(0.0)).alias("effect"))
    joined = null_safe_join(segments, effects, keys)
    return materialize(
        joined.withColumn("score", F.col("score") + F.col("effect")).drop("effect")
    )


def _age_decade_effect() -> Column:
    """Return a non-null age decade's mean residual, shrunk slightly based on its label variance."""
    positive_rate = F.try_divide("positives", "users")
    effect = F.try_divide(
        "missed", F.col("users") + 8 * positive_rate * (1 - positive_rate)
    )
    return F.when(F.col("age").isNotNull(), effect)


def _attribute_effect() -> Column:
    """Return an attribute value's shrunken mean residual.

    Effects within two standard errors of 0 are zeroed so that uninformative values add no noise.
    """
    shrinkage_factor = F.greatest(
        F.lit(0.0), 1 - F.try_divide("users", F.col("missed") ** 2)
    )
    return shrinkage_factor * F.col("missed") / (F.col("users") + SHRINKAGE_USERS)
