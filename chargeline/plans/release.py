"""Vehicle rows for outside use, in which no single vehicle can be recognised."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargeline.functions.cells import trim_space
from chargeline.functions.text import canonical_name
from chargeline.plans.history import current_vehicles
from chargeline.session import cut_lineage, lake_path
from chargeline.sources.layers import layer_overwrite, layer_scan

log = logging.getLogger(__name__)

# From the finest place to the coarsest.
LOCATION_LEVELS = ("2020_census_tract", "postal_code", "county", "state")


def coarsened_groups(vehicles: DataFrame, k: int) -> DataFrame:
    """``make``, ``model``, ``model_year``, ``level``, ``location`` and ``vehicles`` of equal vehicles; ``level`` is NULL if they are withheld.

    A vehicle is shown at the finest level at which at least ``k`` vehicles that no finer level shows have the same
    description and place.  Equal vehicles are counted first, so the size of a group does not matter.
    """
    places = [F.when(trim_space(F.col(f"`{c}`").cast("string")) != "", trim_space(F.col(f"`{c}`").cast("string"))) for c in LOCATION_LEVELS]
    description = ["make", "model", "model_year"]
    groups = vehicles.groupBy(canonical_name("make").alias("make"), canonical_name("model").alias("model"), "model_year",
                              *(p.alias(f"place_{i}") for i, p in enumerate(places, 1))).agg(F.count("*").alias("vehicles"))
    groups = groups.withColumn("level", F.lit(None).cast("int"))
    for i in range(1, len(places) + 1):
        left = F.when(F.col("level").isNull(), F.col("vehicles"))
        together = F.sum(left).over(Window.partitionBy(*description, f"place_{i}"))
        groups = groups.withColumn("level", F.coalesce("level", F.when(F.col(f"place_{i}").isNotNull() & (together >= k), F.lit(i))))
    location = F.get(F.array(*(f"place_{i}" for i in range(1, len(places) + 1))), F.col("level") - 1)
    return groups.select(*description, "level", location.alias("location"), "vehicles")


def anonymous_vehicle_release(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Store and return the current vehicles, one row each, with places so coarse that each row occurs at least ``k`` times.

    Vehicles that are rare even within their state are withheld; their number is logged.
    """
    groups = cut_lineage(coarsened_groups(current_vehicles(spark, tables_dir), k))
    withheld = groups.where("level is null").agg(F.coalesce(F.sum("vehicles"), F.lit(0))).first()[0]
    log.info("anonymous release: %s vehicles withheld", withheld)
    path = lake_path(spark, tables_dir, "gold", "anonymous_release")
    shown = groups.where("level is not null").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "vehicles")))
    layer_overwrite(shown.drop("vehicles", "copy"), path)
    return layer_scan(spark, path)
