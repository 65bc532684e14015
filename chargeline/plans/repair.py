"""Repairs of vehicle records from what other records tell."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeline.functions.text import canonical_name
from chargeline.operators.quality import all_valid, valid_records
from chargeline.plans.history import CURRENT_VEHICLES_SQL, current_vehicles
from chargeline.plans.vehicles import SILVER_COLUMNS, VALID_ROW_SQL, silver_select, vehicle_rules
from chargeline.session import bounded_broadcast

NAMES, NUMBERS = ("make", "model"), ("electric_range", "model_year")
REPAIRABLE = tuple(sorted((*NAMES, *NUMBERS)))


def vehicle_record_repair_of(current: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Valid rows after missing or impossible makes, models, years and ranges were filled in.

    A value is taken from vehicles with the same leading VIN characters: the most frequent one there is, unless
    two are equally frequent.  Evidence is counted before it is joined, one row per VIN beginning, so a
    beginning that very many vehicles share costs no more than a rare one.
    """
    bounds = {r.column: all_valid([r]) for r in vehicle_rules(as_of) if r.column in NUMBERS}
    good = {c: F.when(canonical_name(c) != "", canonical_name(c)) for c in NAMES} | {c: F.when(bounds[c], F.col(c)) for c in NUMBERS}
    vin = F.when(canonical_name("vin_1_10") != "", canonical_name("vin_1_10"))
    rows = current.select(*silver_select(), vin.alias("vin"), *(good[c].alias(f"good_{c}") for c in REPAIRABLE))

    votes = rows.where("vin is not null").select("vin", F.inline(F.array(*(
        F.struct(F.lit(c).alias("name"), F.col(f"good_{c}").cast("string").alias("value")) for c in REPAIRABLE))))
    votes = votes.where("value is not null").groupBy("vin", "name", "value").agg(F.count("*").alias("n"))
    # The largest count, and the least and greatest value that have it: they differ if there is a tie.
    most = votes.groupBy("vin", "name").agg(F.max(F.struct("n", "value")).alias("high"), F.min(F.struct((-F.col("n")).alias("n"), "value")).alias("low"))
    only = most.where("high.value = low.value")
    found = only.groupBy("vin").agg(*(F.max(F.when(F.col("name") == c, F.col("high.value"))).alias(f"found_{c}") for c in REPAIRABLE))
    wanted = rows.where(" or ".join(f"good_{c} is null" for c in REPAIRABLE)).select("vin").distinct()
    found = bounded_broadcast(found.join(wanted, "vin", "left_semi"))

    filled = {c: F.col(f"good_{c}").isNull() & F.col(f"found_{c}").isNotNull() for c in REPAIRABLE}
    kinds = dict(current.dtypes)
    value = lambda c: F.when(filled[c], F.col(f"found_{c}").cast(kinds[c])).otherwise(F.col(c)).alias(c) if c in REPAIRABLE else F.col(f"`{c}`")
    repaired = F.array_compact(F.array(*(F.when(filled[c], F.lit(c)) for c in REPAIRABLE)))
    return valid_records(rows.join(found, "vin", "left").select(*map(value, SILVER_COLUMNS), repaired.alias("repaired")), vehicle_rules(as_of))


def vehicle_record_repair(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Current vehicles that are valid after repair, with the names of the columns that were filled in."""
    return vehicle_record_repair_of(current_vehicles(spark, tables_dir), as_of)


# ------------------------------------------------------------------------- reference SQL

_NAME = "nullif(upper(regexp_replace({0}, '^\\s+|\\s+$', '', 'g')), '')"
_GOOD = {"make": _NAME.format("make"), "model": _NAME.format("model"),
         "electric_range": "CASE WHEN electric_range > 0 AND electric_range < 1000 THEN electric_range END",
         "model_year": "CASE WHEN model_year BETWEEN 1886 AND year(current_date) + 1 THEN model_year END"}
_VOTES = "".join(f""",
{c}_votes AS (SELECT vin, {_GOOD[c]} AS v, count(*) AS n FROM c WHERE vin IS NOT NULL AND {_GOOD[c]} IS NOT NULL GROUP BY ALL),
{c}_best AS (SELECT vin, any_value(v) AS v FROM {c}_votes x WHERE n = (SELECT max(n) FROM {c}_votes y WHERE y.vin = x.vin) GROUP BY vin HAVING count(*) = 1)"""
                 for c in REPAIRABLE)

VEHICLE_RECORD_REPAIR_SQL = f"""
WITH c AS (SELECT *, {_NAME.format('vin_1_10')} AS vin FROM ({CURRENT_VEHICLES_SQL})){_VOTES},
r AS (SELECT {', '.join(f'CASE WHEN {_GOOD[x]} IS NULL AND {x}_best.v IS NOT NULL THEN {x}_best.v ELSE c.{x} END AS {x}' if x in REPAIRABLE else f'c."{x}"' for x in SILVER_COLUMNS)},
  list_filter([{', '.join(f"CASE WHEN {_GOOD[x]} IS NULL AND {x}_best.v IS NOT NULL THEN '{x}' END" for x in REPAIRABLE)}], lambda x: x IS NOT NULL) AS repaired
  FROM c {' '.join(f'LEFT JOIN {x}_best ON {x}_best.vin = c.vin' for x in REPAIRABLE)})
SELECT * FROM r WHERE {VALID_ROW_SQL}
"""
