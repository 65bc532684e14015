"""Searches over the registry against plain Python versions, on the small tables with NULLs and repeated keys."""

from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from chargeline.operators.quality import all_valid
from chargeline.plans import matching, patterns, periods
from chargeline.plans.history import current_vehicles, snapshot_vehicles
from chargeline.plans.serving import row_differences
from chargeline.plans.vehicles import all_silver_rows, vehicle_rules
from chargeline.streaming.notices import NOTICE_BURSTS_SQL, notice_bursts
from oracle import assert_same, rows_of


def test_vehicles_are_matched_once_and_best_first(spark, odd):
    changed = (F.col("snap_idx") >= 12) & F.col("dol_vehicle_id").rlike("[35]$")
    rows = snapshot_vehicles(spark, odd).withColumn("dol_vehicle_id", F.when(changed, F.concat(F.lit("R"), "dol_vehicle_id")).otherwise(F.col("dol_vehicle_id")))
    rows = rows.cache()
    first, last = {}, {}
    for r in rows.collect():
        i = r.dol_vehicle_id
        first[i] = min(first.get(i, r), r, key=lambda x: x.snap_idx)
        last[i] = max(last.get(i, r), r, key=lambda x: x.snap_idx)
    vin = lambda r: (r.vin_1_10 or "").strip().upper()
    comers = defaultdict(list)
    for r in first.values():
        comers[vin(r), r.snap_idx].append(r)
    pairs = []
    for old in last.values():
        for new in comers[vin(old), old.snap_idx + 1] if vin(old) else ():
            agreement = sum(old[c] == new[c] for c in matching.COMPARED)
            if agreement >= 12:
                pairs.append((-agreement, old.dol_vehicle_id, new.dol_vehicle_id, new.as_of_date))
    used, expected = set(), []
    for a, old, new, day in sorted(pairs):
        if ("old", old) not in used and ("new", new) not in used:
            used |= {("old", old), ("new", new)}
            expected.append((old, new, day, -a))
    assert len(expected) > 10
    assert rows_of(matching.rekeyed_vehicles(rows).collect()) == rows_of(expected)


def test_best_matches_equal_one_after_another(spark):
    # b's best partner is taken by a, so b gets its second choice
    pairs = [("a", "x", 15), ("b", "x", 14), ("b", "y", 13), ("c", "y", 13), ("c", "z", 12), ("d", "z", 12)]
    got = matching.best_matches(spark.createDataFrame(pairs, "old_id string, new_id string, agreement int"))
    assert rows_of(got.collect()) == rows_of([("a", "x", 15), ("b", "y", 13), ("c", "z", 12)])
    assert matching.best_matches(got.limit(0)).count() == 0


def test_failure_patterns_equal_enumeration(spark, odd):
    rows = all_silver_rows(spark, odd)
    listed = rows.select(*patterns.ATTRIBUTES, F.coalesce(all_valid(vehicle_rules()), F.lit(False)).alias("ok")).collect()
    counts = {True: Counter(), False: Counter()}
    total = Counter(r.ok for r in listed)
    for r in listed:
        items = sorted(f"{c} is null" if r[c] is None else f"{c}={r[c]}" for c in patterns.ATTRIBUTES)
        for k in (1, 2, 3):
            counts[r.ok].update(combinations(items, k))
    out = {p for p, n in counts[False].items() if 100 * n >= total[False] and n * total[True] >= 2 * counts[True][p] * total[False]}
    out = {p for p in out if not any(s in out for k in range(1, len(p)) for s in combinations(p, k))}
    assert out
    got = patterns.quality_failure_patterns(spark, odd).collect()
    assert rows_of(got) == rows_of([(list(p), counts[False][p], counts[True][p]) for p in out])
    assert patterns.failure_patterns_of(rows, F.lit(True)).count() == 0


def test_dependencies_equal_enumeration(spark, odd):
    columns = ("county", "city", "postal_code", "model", "make", "model_year", "state")
    rows = current_vehicles(spark, odd).select(*columns)
    data = [r.asDict() for r in rows.collect()]

    def check(xs, a):
        groups = defaultdict(Counter)
        for r in data:
            groups[tuple(r[x] for x in xs)][r[a]] += 1
        again = [g for g in groups.values() if sum(g.values()) > 1]
        checked = sum(sum(g.values()) for g in again)
        return checked, sum(sum(g.values()) - max(g.values()) for g in again)

    holds = lambda r: 2 * r[0] >= len(data) and r[1] <= 0.05 * r[0]
    expected = []
    for a in columns:
        if max(Counter(r[a] for r in data).values()) >= 0.95 * len(data):
            continue
        rest = [c for c in columns if c != a]
        single = [x for x in rest if holds(check([x], a))]
        expected += [([x], a, *check([x], a)) for x in single]
        expected += [(sorted(p), a, *check(p, a)) for p in combinations(rest, 2) if not set(p) & set(single) and holds(check(p, a))]
    assert expected
    assert rows_of(patterns.column_dependencies_of(rows, columns).collect()) == rows_of(expected)


def test_pairs_that_cannot_determine_a_column_are_not_counted(spark, monkeypatch):
    """Any two of a, b and c give the third, with a few errors.  No two columns can give e, which has many values."""
    data = [(i % 7, i // 7 % 5 or None, (i % 7 + i // 7 % 5) % 7 if i % 50 else 9, i % 10 // 9, i * i // 35 % 97) for i in range(3500)]
    rows = spark.createDataFrame(data, "a int, b int, c int, d int, e int")
    counted, count = [], patterns._violations
    monkeypatch.setattr(patterns, "_violations", lambda hashed, checks: counted.append(checks) or count(hashed, checks))
    got = {(*r.determinant, r.dependent): r.violations for r in patterns.column_dependencies_of(rows, tuple("abcde")).collect()}
    assert got.keys() == {("a", "b", "c"), ("a", "c", "b"), ("b", "c", "a")}
    assert (("c0", "c1"), "c2") in counted[1] and not [x for x, a in counted[1] if a == "c4"]
    assert patterns.column_dependencies_of(rows.limit(0), tuple("abcde")).count() == 0


def test_tasks_share_the_checks(spark, monkeypatch):
    rows = spark.createDataFrame([(i % 3, i % 6 or None, i % 4) for i in range(60)] + [(None, None, None)] * 2, "c0 int, c1 int, c2 int")
    checks = [((x,), a) for x in rows.columns for a in rows.columns if a != x] + [(("c0", "c2"), "c1")]
    found = []
    for most in (1, 3, 100):
        monkeypatch.setattr(patterns, "CHECKS_PER_TASK", most)
        found.append({k: (n, bad, round(alike, 6)) for k, (n, bad, alike) in patterns._violations(rows, checks).items()})
    assert found[0] == found[1] == found[2] and found[0].keys() == set(checks)
    assert found[0][("c1",), "c0"][:2] == (62, 2) and found[0][("c0",), "c1"][:2] == (62, 30)


def test_distinct_vehicles_of_any_period(spark, odd, monkeypatch):
    got = {(r.from_month, r.to_month, r.make): r.vehicles_estimate for r in periods.distinct_vehicles_any_period(spark, odd).collect()}
    seen = defaultdict(set)
    for r in periods.all_silver_rows(spark, odd).join(periods.effective_snapshot_rows(periods.read_export_snapshots(spark, odd)).select("snapshot_id"), "snapshot_id").select(
            "as_of_date", periods.canonical_name("make").alias("make"), periods.vehicle_key().alias("v")).where("v is not null").collect():
        seen[r.as_of_date, r.make].add(r.v)
    dates = sorted({d for d, _ in seen})
    exact = defaultdict(set)
    for (d, make), vehicles in seen.items():
        for a in dates:
            for b in dates:
                if a <= d <= b:
                    exact[a, b, make] |= vehicles
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - len(v)) <= 0.1 * len(v) + 1 for k, v in exact.items())
    monkeypatch.setattr(periods, "all_silver_rows", None)  # a second run reads no records
    assert len(periods.distinct_vehicles_any_period(spark, odd).collect()) == len(got)


def test_bursts_equal_reference_sql(spark, odd):
    assert_same(notice_bursts(spark, odd), NOTICE_BURSTS_SQL, odd)


def test_differences_are_found_row_by_row(spark):
    schema = "a string, b string, x double"
    left = spark.createDataFrame([("1", None, 0.5), ("1", None, 0.5), (None, "1", 0.5), ("2", "b", float("nan")), ("3", "c", None)], schema)
    right = spark.createDataFrame([(None, "1", 0.5), ("1", None, 0.5), ("2", "b", float("nan")), ("3", "c", 1.0)], schema)
    got = {tuple(r) for r in row_differences(left, right, left.columns).collect()}
    assert got == {("gold", 1, "1", None, 0.5), ("gold", 1, "3", "c", None), ("export", 1, "3", "c", 1.0)}
    assert {(("export", "gold")[s == "export"], *r) for s, *r in (tuple(r) for r in row_differences(right, left, left.columns).collect())} == got
    assert row_differences(left, left.repartition(3), left.columns).count() == 0
