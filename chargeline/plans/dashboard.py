"""Dashboard questions over the gold vehicle rows of a snapshot.

Each ``*_of`` function takes gold (or silver) rows and returns the answer lazily; the job of the
same name reads the export tables and builds gold first.  Ties at a limit are broken on the
group keys, ascending with NULL last, so answers are repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeline.functions.text import grouped_int_text, one_decimal_text
from chargeline.operators.ranking import (group_totals, rank_in_group, share_of_total, top_k,
                                          top_n_per_group)
from chargeline.plans.vehicles import BEV, GOLD_ROWS_SQL, PHEV, gold_rows

# ------------------------------------------------------------------------------- lazy forms


def top_makes_by_range_of(gold: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` makes with the highest mean positive electric range."""
    means = (gold.where(F.col("electric_range") > 0)
                 .groupBy("make").agg(F.avg("electric_range").alias("avg_range")))
    return top_k(means, [F.desc("avg_range")], k, tie_break=["make"])


def top_plugin_hybrid_models_of(gold: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most common plug-in hybrid models; equal names of different makes merge."""
    counts = (gold.where(F.col("electric_vehicle_type") == F.lit(PHEV))
                  .groupBy("model").agg(F.count(F.lit(1)).alias("count")))
    return top_k(counts, [F.desc("count")], k, tie_break=["model"])


def recommended_models_of(gold: DataFrame, k: int = 5, more_than: int = 10) -> DataFrame:
    """Best (make, model) pairs by mean positive range, then popularity, among pairs with more
    than ``more_than`` rows after the range filter."""
    pairs = (gold.where(F.col("electric_range") > 0)
                 .groupBy("make", "model")
                 .agg(F.avg("electric_range").alias("avg_range"),
                      F.count(F.lit(1)).alias("popularity"))
                 .where(F.col("popularity") > F.lit(more_than)))
    return top_k(pairs, [F.desc("avg_range"), F.desc("popularity")], k, tie_break=["make", "model"])


def top_makes_in_top_cities_of(gold: DataFrame, cities: int = 5, makes: int = 5) -> DataFrame:
    """Makes ranked 1..``makes`` by count inside the ``cities`` largest cities, sorted by city.

    The city cut is a limit (a NULL city can take a slot and is then lost in the equi-join);
    the make cut is a rank, so ties at the cut may add rows.  Gold is scanned once: counts per
    (city, make) are computed first, the city totals are derived from them, and the at most
    ``cities`` chosen cities are broadcast to filter the counts.
    """
    per_make = gold.groupBy("city", "make").agg(F.count(F.lit(1)).alias("count"))
    largest = top_k(per_make.groupBy("city").agg(F.sum("count").alias("n")),
                    [F.desc("n")], cities, tie_break=["city"]).select("city")
    kept = per_make.join(F.broadcast(largest), "city")
    ranked = top_n_per_group(kept, ["city"], [F.desc("count")], makes)
    return ranked.select("city", "make", "count").orderBy(F.asc_nulls_last("city"))


def plugin_hybrid_model_shares_of(gold: DataFrame, k: int = 5) -> DataFrame:
    """The top plug-in hybrid models with their percentage of the returned models' total."""
    return share_of_total(top_plugin_hybrid_models_of(gold, k), "count", "share_pct")


def top_city_make_totals_of(gold: DataFrame, cities: int = 5, makes: int = 5) -> DataFrame:
    """The top-city make ranking with each city's total over its retained makes."""
    rows = top_makes_in_top_cities_of(gold, cities, makes)
    return group_totals(rows, ["city"], "count", "city_total").orderBy(F.asc_nulls_last("city"))


def recommended_models_display_of(gold: DataFrame, k: int = 5, more_than: int = 10) -> DataFrame:
    """The recommended pairs with range and popularity as display text."""
    return recommended_models_of(gold, k, more_than).select(
        "make", "model",
        one_decimal_text("avg_range").alias("avg_range_text"),
        grouped_int_text("popularity").alias("popularity_text"))


def make_range_profile_of(gold: DataFrame) -> DataFrame:
    """Per make: rows, rows with a positive range, and that range's min, max and mean."""
    r = F.when(F.col("electric_range") > 0, F.col("electric_range"))
    return gold.groupBy("make").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.count(r).alias("ranged"),
        F.min(r).alias("min_range"),
        F.max(r).alias("max_range"),
        F.avg(r).alias("avg_range"))


def city_make_ranking_all_of(gold: DataFrame) -> DataFrame:
    """Every (city, make) with its count, its rank inside the city and the city's rows."""
    per_make = gold.groupBy("city", "make").agg(F.count(F.lit(1)).alias("count"))
    ranked = rank_in_group(per_make, ["city"], [F.desc("count")], "make_rank")
    return group_totals(ranked, ["city"], "count", "city_vehicles")


def district_type_counts_of(gold: DataFrame) -> DataFrame:
    """Per legislative district: BEV, PHEV, other and total rows in one row."""
    t = F.col("electric_vehicle_type")
    return gold.groupBy("legislative_district").agg(
        F.count_if(t == F.lit(BEV)).alias("bev"),
        F.count_if(t == F.lit(PHEV)).alias("phev"),
        F.count_if(t.isNull() | ~t.isin(BEV, PHEV)).alias("other"),
        F.count(F.lit(1)).alias("total"))


def make_year_rollup_of(gold: DataFrame) -> DataFrame:
    """Counts per (make, model_year), per make and in total, from one rollup aggregate."""
    rolled = gold.rollup("make", "model_year").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("vehicles"))
    level = (F.when(F.col("_g") == 0, "make_year").when(F.col("_g") == 1, "make").otherwise("total"))
    return rolled.select(level.alias("level"), "make", "model_year", "vehicles")


def state_value_counts_of(gold: DataFrame) -> DataFrame:
    """Each distinct state value (NULL included) with its row count."""
    return gold.groupBy("state").agg(F.count(F.lit(1)).alias("rows"))


# ------------------------------------------------------------------------------------- jobs


def top_makes_by_range(spark: SparkSession, tables_dir: str, k: int = 5, snapshot=None, as_of=None) -> DataFrame:
    """:func:`top_makes_by_range_of` over the gold rows of ``snapshot`` (default: the latest published one)."""
    return top_makes_by_range_of(gold_rows(spark, tables_dir, snapshot, as_of), k)


def top_plugin_hybrid_models(spark: SparkSession, tables_dir: str, k: int = 5, snapshot=None, as_of=None) -> DataFrame:
    """:func:`top_plugin_hybrid_models_of` over the gold rows of ``snapshot`` (default: the latest published one)."""
    return top_plugin_hybrid_models_of(gold_rows(spark, tables_dir, snapshot, as_of), k)


def recommended_models(spark: SparkSession, tables_dir: str, k: int = 5, more_than: int = 10,
                       snapshot=None, as_of=None) -> DataFrame:
    """:func:`recommended_models_of` over the gold rows of ``snapshot`` (default: the latest published one)."""
    return recommended_models_of(gold_rows(spark, tables_dir, snapshot, as_of), k, more_than)


def top_makes_in_top_cities(spark: SparkSession, tables_dir: str, cities: int = 5, makes: int = 5,
                            snapshot=None, as_of=None) -> DataFrame:
    """:func:`top_makes_in_top_cities_of` over the gold rows of ``snapshot`` (default: the latest published one)."""
    return top_makes_in_top_cities_of(gold_rows(spark, tables_dir, snapshot, as_of), cities, makes)


def plugin_hybrid_model_shares(spark: SparkSession, tables_dir: str, k: int = 5, snapshot=None, as_of=None) -> DataFrame:
    """:func:`plugin_hybrid_model_shares_of` over the gold rows of ``snapshot`` (default: the latest published one)."""
    return plugin_hybrid_model_shares_of(gold_rows(spark, tables_dir, snapshot, as_of), k)


def top_city_make_totals(spark: SparkSession, tables_dir: str, cities: int = 5, makes: int = 5,
                         snapshot=None, as_of=None) -> DataFrame:
    """:func:`top_city_make_totals_of` over the gold rows of ``snapshot`` (default: the latest published one)."""
    return top_city_make_totals_of(gold_rows(spark, tables_dir, snapshot, as_of), cities, makes)


def recommended_models_display(spark: SparkSession, tables_dir: str, k: int = 5, more_than: int = 10,
                               snapshot=None, as_of=None) -> DataFrame:
    """:func:`recommended_models_display_of` over the gold rows of ``snapshot`` (default: the latest published one)."""
    return recommended_models_display_of(gold_rows(spark, tables_dir, snapshot, as_of), k, more_than)


def make_range_profile(spark: SparkSession, tables_dir: str, snapshot=None, as_of=None) -> DataFrame:
    """:func:`make_range_profile_of` over the gold rows of ``snapshot`` (default: the latest published one)."""
    return make_range_profile_of(gold_rows(spark, tables_dir, snapshot, as_of))


def city_make_ranking_all(spark: SparkSession, tables_dir: str, snapshot=None, as_of=None) -> DataFrame:
    """:func:`city_make_ranking_all_of` over the gold rows of ``snapshot`` (default: the latest published one)."""
    return city_make_ranking_all_of(gold_rows(spark, tables_dir, snapshot, as_of))


def district_type_counts(spark: SparkSession, tables_dir: str, snapshot=None, as_of=None) -> DataFrame:
    """:func:`district_type_counts_of` over the gold rows of ``snapshot`` (default: the latest published one)."""
    return district_type_counts_of(gold_rows(spark, tables_dir, snapshot, as_of))


def make_year_rollup(spark: SparkSession, tables_dir: str, snapshot=None, as_of=None) -> DataFrame:
    """:func:`make_year_rollup_of` over the gold rows of ``snapshot`` (default: the latest published one)."""
    return make_year_rollup_of(gold_rows(spark, tables_dir, snapshot, as_of))


def state_value_counts(spark: SparkSession, tables_dir: str, snapshot=None, as_of=None) -> DataFrame:
    """:func:`state_value_counts_of` over the gold rows of ``snapshot`` (default: the latest published one)."""
    return state_value_counts_of(gold_rows(spark, tables_dir, snapshot, as_of))


# ------------------------------------------------------------------------- reference SQL

TOP_MAKES_BY_RANGE_SQL = f"""
SELECT make, avg(electric_range)::DOUBLE AS avg_range FROM ({GOLD_ROWS_SQL})
WHERE electric_range > 0 GROUP BY make
ORDER BY avg_range DESC, make ASC NULLS LAST LIMIT 5
"""

TOP_PLUGIN_HYBRID_MODELS_SQL = f"""
SELECT model, count(*)::BIGINT AS count FROM ({GOLD_ROWS_SQL})
WHERE electric_vehicle_type = '{PHEV}' GROUP BY model
ORDER BY count DESC, model ASC NULLS LAST LIMIT 5
"""

RECOMMENDED_MODELS_SQL = f"""
SELECT make, model, avg(electric_range)::DOUBLE AS avg_range, count(*)::BIGINT AS popularity
FROM ({GOLD_ROWS_SQL}) WHERE electric_range > 0 GROUP BY make, model HAVING count(*) > 10
ORDER BY avg_range DESC, popularity DESC, make ASC NULLS LAST, model ASC NULLS LAST LIMIT 5
"""

TOP_MAKES_IN_TOP_CITIES_SQL = f"""
WITH gold AS ({GOLD_ROWS_SQL}),
top_cities AS (SELECT city, count(*) AS n FROM gold GROUP BY city
               ORDER BY n DESC, city ASC NULLS LAST LIMIT 5),
ranked AS (SELECT g.city, g.make, count(*)::BIGINT AS count,
                  rank() OVER (PARTITION BY g.city ORDER BY count(*) DESC) AS r
           FROM gold g JOIN top_cities t ON g.city = t.city GROUP BY g.city, g.make)
SELECT city, make, count FROM ranked WHERE r <= 5 ORDER BY city
"""

PLUGIN_HYBRID_MODEL_SHARES_SQL = f"""
SELECT model, count, 100.0 * count / sum(count) OVER () AS share_pct
FROM ({TOP_PLUGIN_HYBRID_MODELS_SQL})
"""

TOP_CITY_MAKE_TOTALS_SQL = f"""
SELECT city, make, count, sum(count) OVER (PARTITION BY city)::BIGINT AS city_total
FROM ({TOP_MAKES_IN_TOP_CITIES_SQL})
"""

RECOMMENDED_MODELS_DISPLAY_SQL = f"""
SELECT make, model, format('{{:.1f}}', avg_range) AS avg_range_text, format('{{:,}}', popularity) AS popularity_text
FROM ({RECOMMENDED_MODELS_SQL})
"""

MAKE_RANGE_PROFILE_SQL = f"""
SELECT make, count(*)::BIGINT AS vehicles,
  count(*) FILTER (WHERE electric_range > 0)::BIGINT AS ranged,
  min(electric_range) FILTER (WHERE electric_range > 0) AS min_range,
  max(electric_range) FILTER (WHERE electric_range > 0) AS max_range,
  avg(electric_range) FILTER (WHERE electric_range > 0)::DOUBLE AS avg_range
FROM ({GOLD_ROWS_SQL}) GROUP BY make
"""

CITY_MAKE_RANKING_ALL_SQL = f"""
SELECT city, make, count(*)::BIGINT AS count,
  CAST(rank() OVER (PARTITION BY city ORDER BY count(*) DESC) AS INTEGER) AS make_rank,
  sum(count(*)) OVER (PARTITION BY city)::BIGINT AS city_vehicles
FROM ({GOLD_ROWS_SQL}) GROUP BY city, make
"""

DISTRICT_TYPE_COUNTS_SQL = f"""
SELECT legislative_district,
  count(*) FILTER (WHERE electric_vehicle_type = '{BEV}')::BIGINT AS bev,
  count(*) FILTER (WHERE electric_vehicle_type = '{PHEV}')::BIGINT AS phev,
  count(*) FILTER (WHERE electric_vehicle_type IS NULL
                   OR electric_vehicle_type NOT IN ('{BEV}', '{PHEV}'))::BIGINT AS other,
  count(*)::BIGINT AS total
FROM ({GOLD_ROWS_SQL}) GROUP BY legislative_district
"""

MAKE_YEAR_ROLLUP_SQL = f"""
SELECT CASE grouping(make, model_year) WHEN 0 THEN 'make_year' WHEN 1 THEN 'make' ELSE 'total' END AS level,
  make, model_year, count(*)::BIGINT AS vehicles
FROM ({GOLD_ROWS_SQL}) GROUP BY ROLLUP (make, model_year)
"""

STATE_VALUE_COUNTS_SQL = f"""
SELECT state, count(*)::BIGINT AS rows FROM ({GOLD_ROWS_SQL}) GROUP BY state
"""
