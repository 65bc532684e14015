"""Vehicles that left the register under one id and came back under another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeline.functions.text import canonical_name
from chargeline.plans.vehicles import VEHICLE_ATTRIBUTES
from chargeline.session import cut_lineage

COMPARED = tuple(c for c in VEHICLE_ATTRIBUTES if c != "vin_1_10")
MIN_AGREEMENT = 12


def alike_pairs(left: DataFrame, right: DataFrame, min_agreement: int = MIN_AGREEMENT) -> DataFrame:
    """``old_id``, ``new_id``, ``as_of_date`` and ``agreement`` of rows with equal ``vin`` and ``snap_idx`` that agree in enough columns.

    The columns are dealt to one part more than may differ, so two alike rows are equal in one part at least.
    Only rows that share a part meet, not all that share a VIN beginning.
    """
    parts = len(COMPARED) - min_agreement + 1
    keys = F.array(*(F.xxhash64(F.lit(i), "vin", "snap_idx", *(F.col(f"`{c}`") for c in COMPARED[i::parts])) for i in range(parts)))
    left, right = (side.select("vin", "snap_idx", "as_of_date", "dol_vehicle_id", F.struct(*(F.col(f"`{c}`") for c in COMPARED)).alias("row"), F.explode(keys).alias("key"))
                   for side in (left, right))
    pairs = left.alias("l").join(right.alias("r"), "key").where("l.vin = r.vin and l.snap_idx = r.snap_idx")
    agreement = sum(F.col(f"l.row.`{c}`").eqNullSafe(F.col(f"r.row.`{c}`")).cast("int") for c in COMPARED)
    return (pairs.select(F.col("l.dol_vehicle_id").alias("old_id"), F.col("r.dol_vehicle_id").alias("new_id"), F.col("r.as_of_date").alias("as_of_date"), agreement.alias("agreement"))
            .where(F.col("agreement") >= min_agreement).distinct())


def best_matches(pairs: DataFrame) -> DataFrame:
    """The pairs accepted one after another by descending ``agreement``, then ids, skipping those with an id already taken.

    In each round all pairs that come first for both their ids are accepted at once, which gives the same result.
    """
    order = F.struct((-F.col("agreement")).alias("a"), "old_id", "new_id")
    left, accepted = cut_lineage(pairs), None
    while not left.isEmpty():
        first = lambda c: F.min(order).over(Window.partitionBy(c))
        ranked = cut_lineage(left.withColumn("taken", (first("old_id") == order) & (first("new_id") == order)))
        taken = ranked.where("taken").drop("taken")
        accepted = taken if accepted is None else accepted.unionByName(taken)
        left = cut_lineage(ranked.where("not taken").drop("taken").join(taken.select("old_id"), "old_id", "left_anti")
                           .join(taken.select("new_id"), "new_id", "left_anti"))
    return pairs.limit(0) if accepted is None else accepted


def rekeyed_vehicles(vehicles: DataFrame) -> DataFrame:
    """``old_id``, ``new_id``, ``as_of_date`` and ``agreement`` of vehicles that left and came back at once under a new id.

    ``vehicles`` has a row per vehicle and snapshot, as ``history.snapshot_vehicles`` gives them.  The last row
    under the old id and the first under the new one have the same VIN beginning and agree in at least 12 of the
    other columns.  No vehicle is matched twice.
    """
    rows = F.struct(*(F.col(f"`{c}`") for c in vehicles.columns))
    ends = cut_lineage(vehicles.groupBy("dol_vehicle_id").agg(F.max_by(rows, "snap_idx").alias("last"), F.min_by(rows, "snap_idx").alias("first")))
    vin = canonical_name("vin_1_10")
    side = lambda name: ends.select(f"{name}.*").withColumn("vin", vin).where("vin != ''")
    leavers = side("last").withColumn("snap_idx", F.col("snap_idx") + 1)  # the snapshot that lacks them
    pairs = alike_pairs(leavers, side("first"))
    return best_matches(pairs).select("old_id", "new_id", "as_of_date", F.col("agreement").cast("int").alias("agreement"))
