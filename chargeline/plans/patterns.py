"""Patterns among attributes of vehicle rows: what rejected rows have in common, and which columns determine others."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from itertools import combinations
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeline.operators.quality import all_valid
from chargeline.plans.history import current_vehicles
from chargeline.plans.vehicles import VEHICLE_ATTRIBUTES, all_silver_rows, vehicle_rules
from chargeline.session import cut_lineage

ATTRIBUTES = ("snapshot_id", "county", "make", "model_year", "electric_vehicle_type", "cafv_eligibility", "electric_utility")
MIN_PERCENT, TIMES, MOST_ITEMS = 1, 2, 3


def failure_patterns_of(rows: DataFrame, valid: Column, attributes=ATTRIBUTES) -> DataFrame:
    """``pattern``, ``rejected`` and ``valid``: combinations of up to three values that stand out among rejected rows.

    A pattern stands out if it matches at least 1 % of the rejected rows and its share of these is at least twice
    its share of the valid ones, while no part of it stands out.  Values that are rarer by themselves are
    merged before combinations are counted, as no pattern can hold them.  For the same reason each set of attributes has
    at most 100 patterns, so these are compared on the driver.
    """
    counts = cut_lineage(rows.select(*attributes, F.coalesce(valid, F.lit(False)).alias("ok")).groupBy(*attributes).agg(
        F.count_if(~F.col("ok")).alias("rejected"), F.count_if("ok").alias("valid")))
    n_rejected, n_valid = counts.agg(F.coalesce(F.sum("rejected"), F.lit(0)), F.coalesce(F.sum("valid"), F.lit(0))).first()
    result = "pattern array<string>, rejected long, valid long"
    if not n_rejected:
        return rows.sparkSession.createDataFrame([], result)
    often = F.col("rejected") * 100 >= MIN_PERCENT * n_rejected
    sums = [F.sum(c).alias(c) for c in ("rejected", "valid")]
    text = lambda c: F.coalesce(F.concat(F.lit(f"{c}="), F.col(c).cast("string")), F.lit(f"{c} is null"))
    items = counts.select("rejected", "valid", *(text(c).alias(c) for c in attributes))
    singles = items.select("rejected", "valid", F.explode(F.array(*attributes)).alias("item")).groupBy("item").agg(*sums).where(often)
    frequent = [r["item"] for r in singles.select("item").collect()]
    merged = cut_lineage(items.groupBy(*(F.when(F.col(c).isin(frequent), F.col(c)).alias(c) for c in attributes)).agg(*sums))
    sets = [list(s) for k in range(1, MOST_ITEMS + 1) for s in combinations(attributes, k)]
    found = (merged.groupingSets(sets, *attributes).agg(F.grouping_id().alias("id"), *sums)
             .select(F.array_sort(F.array_compact(F.array(*attributes))).alias("pattern"), (F.lit(len(attributes)) - F.bit_count("id")).alias("size"), "rejected", "valid")
             .where(often & (F.size("pattern") == F.col("size"))).collect())
    out = {frozenset(r["pattern"]): r for r in found if r["rejected"] * n_valid >= TIMES * r["valid"] * n_rejected}
    parts = lambda p: (frozenset(s) for k in range(1, len(p)) for s in combinations(p, k))
    return rows.sparkSession.createDataFrame([(r["pattern"], r["rejected"], r["valid"]) for p, r in out.items() if not any(s in out for s in parts(p))], result)


def quality_failure_patterns(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """What rows that break a quality rule have in common, over all delivered snapshots."""
    return failure_patterns_of(all_silver_rows(spark, tables_dir), all_valid(vehicle_rules(as_of)))


# ------------------------------------------------------------------- dependencies

MIN_CHECKED, MAX_VIOLATIONS, CONSTANT = 0.5, 0.05, 0.95
CHECKS_PER_TASK = 32  # a task keeps the combinations of all its checks in memory


def _violations(hashed: DataFrame, checks: list[tuple[tuple[str, ...], str]]) -> dict:
    """For each determinant and dependent: rows whose determinant occurs again, the fewest that break the rule, and
    the sum of n * ln(n) over the numbers n of rows that have the same values in all these columns."""
    at = {c: i for i, c in enumerate(hashed.columns)}
    codes = [((i * len(at) + at[x[0]]) * len(at) + at[x[-1]]) * len(at) + at[a] for i, (x, a) in enumerate(checks)]
    if not codes:
        return {}
    place = lambda k: F.get("cells", (F.floor(F.col("code") / len(at) ** k) % len(at)).cast("int"))

    def sums(some: list[int]) -> DataFrame:
        cells = hashed.select(F.array(*hashed.columns).alias("cells"), F.explode(F.lit(some)).alias("code"))
        groups = cells.groupBy("code", F.xxhash64(place(2), place(1)).alias("x"), place(0).alias("a")).agg(F.count("*").alias("n"))
        groups = groups.groupBy("code", "x").agg(F.sum("n").alias("n"), F.max("n").alias("top"), F.sum(F.col("n") * F.ln("n")).alias("alike")).where("n > 1")
        return groups.groupBy("code").agg(F.sum("n").alias("checked"), F.sum(F.col("n") - F.col("top")).alias("violations"), F.sum("alike").alias("alike"))

    found = reduce(DataFrame.unionAll, [sums(codes[i:i + CHECKS_PER_TASK]) for i in range(0, len(codes), CHECKS_PER_TASK)])
    return {checks[r["code"] // len(at) ** 3]: (r["checked"], r["violations"], r["alike"]) for r in found.collect()}


def most_entropy_added(values: int) -> float:
    """The most entropy that a dependent with so many values adds to its determinant, by Fano's inequality."""
    p = MAX_VIOLATIONS
    return p * log(values - 1) - p * log(p) - (1 - p) * log(1 - p)


def column_dependencies_of(rows: DataFrame, columns=tuple(VEHICLE_ATTRIBUTES)) -> DataFrame:
    """``determinant``, ``dependent``, ``rows_checked`` and ``violations``: one or two columns that nearly determine another.

    At most 5 % of the rows whose determinant occurs again may break the rule, and these rows are at least half of
    all.  Pairs are tried only where neither column does it alone and both repeat often enough; dependents with
    one value in 95 % of all rows are left out.  Values are compared by 64-bit hashes; NULL is a value.

    Counting a pair with a dependent keeps each combination of their values in memory.  So a pair is counted only if the
    entropies of two columns, known from the first pass, let it hold: three columns have at least the entropy of any two.
    """
    names = {f"c{i}": c for i, c in enumerate(columns)}
    hashed = cut_lineage(rows.select(*(F.xxhash64(F.col(f"`{c}`").isNull(), F.col(f"`{c}`")).alias(k) for k, c in names.items())))
    total = hashed.count()
    tops = hashed.select(F.inline(F.array(*(F.struct(F.lit(k).alias("k"), F.col(k).alias("v")) for k in names)))).groupBy("k", "v").count().groupBy("k").agg(F.max("count"), F.count("*"))
    dependents = {k: values for k, top, values in sorted(tops.collect()) if top < CONSTANT * total}
    holds = lambda r: r[0] >= MIN_CHECKED * total and r[1] <= MAX_VIOLATIONS * r[0]
    singles = _violations(hashed, [((x,), a) for x in names for a in dependents if a != x])
    found = {k: r for k, r in singles.items() if holds(r)}
    often = {x for ((x,), _), r in singles.items() if r[0] >= MIN_CHECKED * total}
    alike = {frozenset((x, a)): r[2] for ((x,), a), r in singles.items()}
    entropy = lambda x, y: log(total) - alike.get(frozenset((x, y)), 0) / total  # without a figure, the highest possible
    possible = lambda x, y, a: max(entropy(x, a), entropy(y, a)) - entropy(x, y) <= most_entropy_added(dependents[a]) + 1e-6
    pairs = [((x, y), a) for x, y in combinations(names, 2) if {x, y} <= often for a in dependents
             if a not in (x, y) and ((x,), a) not in found and ((y,), a) not in found and possible(x, y, a)]
    found |= {k: r for k, r in _violations(hashed, pairs).items() if holds(r)}
    return rows.sparkSession.createDataFrame([(sorted(names[c] for c in x), names[a], *r[:2]) for (x, a), r in found.items()],
                                             "determinant array<string>, dependent string, rows_checked long, violations long")


def column_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns of the current vehicles nearly determine others."""
    return column_dependencies_of(current_vehicles(spark, tables_dir))
