"""Interpretable subgroup rules that describe heterogeneous treatment effects on CTR.

The rules are the leaves of an honest causal tree (Athey and Imbens, 2016). Half of the users (the
training sample) select the splits, and only the other half (the estimation sample) estimate the
effect in each leaf, so the search doesn't inflate the reported effects or their significance.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.operators.significance import (
    SIGNIFICANCE_LEVEL,
    Arms,
    arm_moments,
    welch_test_from_moments,
)
from feedgauge.operators.traits import PRE_EXPERIMENT_COUNT_COLUMNS, unpivot_features
from feedgauge.session import materialize

NUMERIC_FEATURES = ("age", "earlier_ctr", *PRE_EXPERIMENT_COUNT_COLUMNS)
CATEGORICAL_FEATURES = ("gender", "os", "source")

# Sufficient statistics per arm: user count, sum of CTR and sum of squared CTR.
_MOMENT_COLUMNS = ("n1", "total1", "squares1", "n2", "total2", "squares2")


class Condition(NamedTuple):
    """A split predicate: ``feature > value`` for numbers, ``feature == value`` for strings.

    Nulls fail both comparisons. The predicate is negated when ``holds`` is false. ``complete``
    indicates that the feature has no nulls.
    """

    feature: str
    value: float | str
    complete: bool = True
    holds: bool = True

    @property
    def test(self) -> Column:
        """A non-null boolean column that is true for users who satisfy the condition."""
        if isinstance(self.value, str):
            predicate = F.col(self.feature).cast("string") == self.value
        else:
            predicate = F.col(self.feature) > self.value
        return predicate.eqNullSafe(True) if self.holds else ~predicate.eqNullSafe(True)


Rule = tuple[Condition, ...]


def format_rule(rule: Rule) -> str:
    """Format a rule as text, keeping only the last threshold per feature and direction."""
    clauses = {}
    non_null_features = {
        condition.feature for condition in rule if condition.holds or condition.complete
    }
    for feature, value, _, holds in rule:
        if isinstance(value, str):
            quoted = json.dumps(value, ensure_ascii=False)
            clauses[feature, value] = (
                f"{feature} {'is' if holds else 'is not'} {quoted}"
            )
        else:
            null_suffix = "" if feature in non_null_features else " (or unknown)"
            clauses[feature, holds] = (
                f"{feature} {'>' if holds else '<='} {value:g}{null_suffix}"
            )
    return " and ".join(clauses.values()) or "everyone"


def fit_subgroup_rules(
    profiles: DataFrame,
    arms: Arms,
    numeric_features: Sequence[str] = NUMERIC_FEATURES,
    categorical_features: Sequence[str] = CATEGORICAL_FEATURES,
    max_depth: int = 3,
    min_users: int = 10,
    min_z: float = 2.0,
) -> DataFrame:
    """Fit rules of up to ``max_depth`` conditions that segment users by treatment effect on CTR.

    Every user matches exactly one ``rule``, and ``users`` counts them. The other columns come from
    the estimation sample: ``effect`` is the treatment mean minus the control mean, and ``verdict``
    is 'helped', 'hurt' or 'unclear'. A split requires ``min_users`` training users in each arm on
    each side, and effects that differ by ``min_z`` standard errors. That threshold can be low,
    because spurious splits don't replicate in the estimation sample. Categorical features are
    split one-vs-rest. Numeric features are rounded to three significant digits and can be split
    at any value.
    """
    rounded = {
        name: _round_to_three_significant_digits(name) for name in numeric_features
    }
    is_training = F.xxhash64(F.lit("rules"), "user_id") < 0
    users = materialize(profiles.withColumns({**rounded, "chooses": is_training}))
    total, *non_null_counts = users.agg(
        F.count("*"), *map(F.count, numeric_features)
    ).first()
    features_with_nulls = {
        name for name, count in zip(numeric_features, non_null_counts) if count < total
    }
    final_rules: list[Rule] = []
    active_rules: list[Rule] = [()]
    for _ in range(max_depth):
        if not active_rules:
            break
        train_df = users.filter("chooses").withColumn("leaf", _leaf_index(active_rules))
        splits = _build_candidate_splits(
            train_df.dropna(subset="leaf"), numeric_features, categorical_features, arms
        )
        best_splits = {
            leaf: Condition(feature, value, complete=feature not in features_with_nulls)
            for leaf, feature, value in _select_best_splits(splits, min_users, min_z)
        }
        final_rules += [
            rule for leaf, rule in enumerate(active_rules) if leaf not in best_splits
        ]
        active_rules = [
            (*active_rules[leaf], split._replace(holds=holds))
            for leaf, split in best_splits.items()
            for holds in (True, False)
        ]
    return _estimate_leaf_effects(users, final_rules + active_rules, arms)


def _round_to_three_significant_digits(col_name: str) -> Column:
    value = F.col(col_name).cast("double")
    return F.when(value.isNotNull(), F.format_string("%.2e", value).cast("double"))


def _leaf_index(rules: Sequence[Rule]) -> Column:
    """Return the index of the rule that a user matches, or null if there is none."""
    predicates = (
        reduce(and_, (condition.test for condition in rule), F.lit(True))
        for rule in rules
    )
    return F.coalesce(
        *(F.when(predicate, index) for index, predicate in enumerate(predicates))
    )


def _build_candidate_splits(
    users: DataFrame,
    numeric_features: Sequence[str],
    categorical_features: Sequence[str],
    arms: Arms,
) -> DataFrame:
    """Return each leaf's candidate splits, with the ``_MOMENT_COLUMNS`` of the matching users.

    A split is a numeric ``cut`` or a ``category``, and ``whole`` holds the leaf totals. Users are
    pre-aggregated by value, and rounding to three significant digits keeps a numeric feature's
    cardinality low enough to sort in a single window partition.
    """
    arm_ctrs = (F.when(F.col("exp_group") == arm, F.col("ctr")) for arm in arms)
    power_sums = (
        F.coalesce(F.sum(ctr**power), F.lit(0.0))
        for ctr in arm_ctrs
        for power in range(3)
    )
    moment_aggs = [expr.alias(name) for name, expr in zip(_MOMENT_COLUMNS, power_sums)]

    def aggregate_by_value(
        features: Sequence[str], data_type: str, value_col: str
    ) -> DataFrame:
        long_df = users.select(
            "leaf", "exp_group", "ctr", unpivot_features(features, data_type)
        )
        non_null_df = long_df.filter("value IS NOT NULL").withColumnRenamed(
            "value", value_col
        )
        return non_null_df.groupBy("leaf", "feature", value_col).agg(*moment_aggs)

    desc_window = Window.partitionBy("leaf", "feature").orderBy(F.desc("cut"))
    moments_above_cut = {
        name: F.sum(name).over(desc_window) - F.col(name) for name in _MOMENT_COLUMNS
    }
    numeric_splits = aggregate_by_value(numeric_features, "double", "cut").withColumns(
        moments_above_cut
    )
    categorical_splits = aggregate_by_value(categorical_features, "string", "category")
    # One row per leaf, so this is small enough to broadcast.
    leaf_totals = F.broadcast(
        users.groupBy("leaf").agg(F.struct(*moment_aggs).alias("whole"))
    )
    return numeric_splits.unionByName(
        categorical_splits, allowMissingColumns=True
    ).join(leaf_totals, "leaf")


def _select_best_splits(splits: DataFrame, min_users: int, min_z: float) -> list[tuple]:
    """Return the best ``(leaf, feature, value)`` for each leaf that has a qualifying split."""
    matched = {name: F.col(name) for name in _MOMENT_COLUMNS}
    unmatched = {name: F.col("whole")[name] - F.col(name) for name in _MOMENT_COLUMNS}
    contrast = variance = F.lit(0.0)
    for side, arm, sign in (
        (matched, 2, 1),
        (matched, 1, -1),
        (unmatched, 2, -1),
        (unmatched, 1, 1),
    ):
        n, total, sum_squares = (
            side[f"{name}{arm}"] for name in ("n", "total", "squares")
        )
        splits = splits.filter(n >= min_users)
        contrast += sign * F.try_divide(total, n)
        variance += F.try_divide(
            sum_squares - F.try_divide(total * total, n), n * (n - 1)
        )
    # Round so that equivalent splits tie regardless of floating-point summation order.
    z = F.round(F.abs(contrast) / F.sqrt(F.greatest(variance, F.lit(1e-12))), 6)
    best = F.max(F.struct(z.alias("z"), "feature", "cut", "category")).alias("best")
    # Penalize for multiple comparisons: the maximum of many candidates is inflated by chance.
    penalized_z = F.col("best.z") / (1 + F.log("tries") / 20)
    best_splits = (
        splits.groupBy("leaf", "feature")
        .agg(best, F.count("*").alias("tries"))
        .filter(penalized_z >= min_z)
        .groupBy("leaf")
        .agg(F.max_by("best", F.struct(penalized_z, "feature")))
    )
    return [
        (leaf, split.feature, split.cut if split.category is None else split.category)
        for leaf, split in sorted(best_splits.collect())
    ]


def _estimate_leaf_effects(
    users: DataFrame, rules: Sequence[Rule], arms: Arms
) -> DataFrame:
    rule_labels = [format_rule(rule) for rule in rules]
    estimation_ctr = F.when(~F.col("chooses"), F.col("ctr"))
    leaf_moments = users.groupBy(
        F.lit(rule_labels)[_leaf_index(rules)].alias("rule")
    ).agg(F.count("*").alias("users"), *arm_moments(estimation_ctr, arms))
    effect = F.col("mean2") - F.col("mean1")
    direction = F.when(effect > 0, "helped").otherwise("hurt")
    verdict = F.when(F.col("p_value") < SIGNIFICANCE_LEVEL, direction).otherwise(
        "unclear"
    )
    return welch_test_from_moments(leaf_moments, ["rule", "users"]).select(
        "rule",
        "users",
        F.col("n1").alias("measured_control"),
        F.col("n2").alias("measured_treated"),
        F.col("mean1").alias("control_ctr"),
        F.col("mean2").alias("treated_ctr"),
        effect.alias("effect"),
        "p_value",
        verdict.alias("verdict"),
    )
