"""Data quality rules and per-batch validation reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RowRule:
    """A row fails if the ``fails`` predicate is true for it."""

    name: str
    fails: Column


@dataclass(frozen=True)
class UniqueRule:
    """A row fails if another row in its batch has the same non-null value in the column."""

    name: str
    column: str

    def judge(self, counts: DataFrame) -> DataFrame:
        return counts.withColumn(
            "fails", F.col("value").isNotNull() & (F.col("count") > 1)
        )


@dataclass(frozen=True)
class KnownValueRule:
    """A row fails unless its value is in ``known``, a single-column lookup DataFrame."""

    name: str
    column: str
    known: DataFrame

    def judge(self, counts: DataFrame) -> DataFrame:
        lookup_df = (
            self.known.toDF("value").distinct().withColumn("listed", F.lit(True))
        )
        return counts.join(lookup_df, "value", "left").withColumn(
            "fails", F.col("listed").isNull()
        )


Rule = RowRule | UniqueRule | KnownValueRule


def check_rules(
    df: DataFrame, batch_col: str, rules: Sequence[Rule], max_failure_rate: float
) -> DataFrame:
    """Evaluate the rules and return one row per batch and rule, with total and failed row counts.

    A rule passes if its failure rate in the batch is at most ``max_failure_rate``, and ``batch_passed`` is true if
    all rules pass. Row rules share one scan. The other rules each read one column and validate its distinct values,
    so a heavily skewed value is a single row in their shuffles and joins.
    """
    row_rules = [rule for rule in rules if isinstance(rule, RowRule)]
    reports = [
        _check_values(df, batch_col, rule)
        for rule in rules
        if not isinstance(rule, RowRule)
    ]
    if row_rules:
        reports.append(_check_rows(df, batch_col, row_rules))
    return (
        reduce(DataFrame.unionByName, reports)
        .withColumn(
            "rule_passed", F.col("n_failed") / F.col("n_rows") <= max_failure_rate
        )
        .withColumn(
            "batch_passed",
            F.bool_and("rule_passed").over(Window.partitionBy(batch_col)),
        )
    )


def _check_rows(df: DataFrame, batch_col: str, rules: Sequence[RowRule]) -> DataFrame:
    rule_results = [
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.count("*").alias("n_rows"),
            F.count_if(rule.fails).alias("n_failed"),
        )
        for rule in rules
    ]
    return df.groupBy(batch_col).agg(F.inline(F.array(*rule_results)))


def _check_values(
    df: DataFrame, batch_col: str, rule: UniqueRule | KnownValueRule
) -> DataFrame:
    counts = df.groupBy(batch_col, F.col(rule.column).alias("value")).count()
    return (
        rule.judge(counts)
        .groupBy(batch_col)
        .agg(
            F.lit(rule.name).alias("rule_name"),
            F.sum("count").alias("n_rows"),
            F.sum(F.when(F.col("fails"), F.col("count")).otherwise(0)).alias(
                "n_failed"
            ),
        )
    )
