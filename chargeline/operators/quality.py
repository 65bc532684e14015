"""Declarative data-quality rules and the profiles derived from them.

Each rule yields a single predicate.  The filter of valid rows, the violation rows and every
counter of the report are derived from that one predicate, so a bound is written once.

Three-valued logic is kept on purpose: a NULL operand makes a range predicate NULL, which fails
the valid-row filter, yet it is not counted as a violation of that range.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeline.functions.arrays import nulls_last_order


@dataclass(frozen=True)
class NotNull:
    """The column must not be NULL (empty text passes)."""

    column: str

    @property
    def name(self) -> str:
        return f"{self.column}_not_null"

    @property
    def counter(self) -> str:
        return f"null_count_{self.column}"

    def predicate(self) -> Column:
        return F.col(self.column).isNotNull()

    def violated(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class Between:
    """``low <(=) column <(=) high``; either bound may be None (unbounded) or a Column."""

    column: str
    low: object = None
    high: object = None
    low_inclusive: bool = True
    high_inclusive: bool = True

    @property
    def name(self) -> str:
        return self.column

    @property
    def counter(self) -> str:
        return f"invalid_{self.column}"

    def predicate(self) -> Column:
        c = F.col(self.column)
        parts = []
        if self.low is not None:
            lo = self.low if isinstance(self.low, Column) else F.lit(self.low)
            parts.append(c >= lo if self.low_inclusive else c > lo)
        if self.high is not None:
            hi = self.high if isinstance(self.high, Column) else F.lit(self.high)
            parts.append(c <= hi if self.high_inclusive else c < hi)
        return functools.reduce(operator.and_, parts) if parts else F.lit(True)

    def violated(self) -> Column:
        # NOT of a NULL comparison stays NULL, so a NULL value is never a violation.
        return ~self.predicate()


def all_valid(rules: Sequence) -> Column:
    """TRUE only when every rule's predicate is TRUE; NULL or FALSE otherwise."""
    return functools.reduce(operator.and_, [r.predicate() for r in rules])


def valid_records(df: DataFrame, rules: Sequence) -> DataFrame:
    """Rows for which all rules hold; rows, duplicates included, are otherwise unchanged."""
    return df.where(all_valid(rules))


def rule_violations(df: DataFrame, rules: Sequence, rule_column: str = "rule") -> DataFrame:
    """One row per input row and broken rule: ``rule`` first, then the input columns.

    Rules are turned into an array of broken-rule names and exploded, so the input is scanned
    once whatever the number of rules.
    """
    broken = F.filter(
        F.array(*[F.when(r.violated(), F.lit(r.name)) for r in rules]), lambda x: x.isNotNull())
    cols = df.columns
    return df.select(F.explode(broken).alias(rule_column), *cols)


def _counter_aggs(rules: Sequence, valid: Column) -> list[Column]:
    return ([F.count(F.lit(1)).alias("_rows"), F.count_if(valid).alias("_valid")]
            + [F.count_if(r.violated()).alias(r.counter) for r in rules])


def quality_profile(df: DataFrame, rules: Sequence, key: str, distinct_column: str,
                    by: Sequence[str] = (), with_values: bool = True) -> DataFrame:
    """The quality report as a lazy DataFrame, one row per ``by`` group (one row when empty).

    Columns: one counter per rule, ``duplicate_count_<key>`` (number of key values, NULL being
    one value, seen in more than one row), ``total_records``, ``valid_records``,
    ``distinct_<distinct_column>_count`` over valid rows (NULL counts), and, when
    ``with_values``, the sorted list ``distinct_<distinct_column>s`` (NULL last).

    One scan and one shuffle: a grouping-sets aggregate groups the rows both by ``key`` (for
    the duplicate count) and by ``distinct_column`` (for the distinct values), with map-side
    partial aggregation, and a second small aggregate folds the groups into the report.
    """
    by = list(by)
    valid = all_valid(rules)
    first = (df.groupingSets([by + [key], by + [distinct_column]], *by, key, distinct_column)
               .agg(F.grouping(key).alias("_gid"), *_counter_aggs(rules, valid)))
    from_key = F.col("_gid") == 0
    from_distinct = ~from_key
    aggs = [_total(from_key, r.counter).alias(r.counter) for r in rules]
    aggs.insert(len([r for r in rules if isinstance(r, NotNull)]),
                F.count_if(from_key & (F.col("_rows") > 1)).alias(f"duplicate_count_{key}"))
    aggs += [
        _total(from_key, "_rows").alias("total_records"),
        _total(from_key, "_valid").alias("valid_records"),
        F.count_if(from_distinct & (F.col("_valid") > 0)).alias(f"distinct_{distinct_column}_count"),
    ]
    if with_values:
        values = F.collect_list(F.when(from_distinct & (F.col("_valid") > 0),
                                       F.struct(F.col(distinct_column).alias("v"))))
        aggs.append(F.transform(F.array_sort(values, lambda a, b: nulls_last_order(a["v"], b["v"])),
                                lambda s: s["v"]).alias(f"distinct_{distinct_column}s"))
    return first.groupBy(*by).agg(*aggs)


def _total(cond: Column, column: str) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(column))), F.lit(0)).cast("long")


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column_name``, ``null_count``, ``non_null_count`` (one scan)."""
    columns = list(columns or df.columns)
    counts = df.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_null_{i}")
                      for i, c in enumerate(columns)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("null_count"))
        for i, c in enumerate(columns)]))
    return (counts.select(F.col("_n"), stacked.alias("s"))
                  .select("s.column_name", "s.null_count",
                          (F.col("_n") - F.col("s.null_count")).alias("non_null_count")))
