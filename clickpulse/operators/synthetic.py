"""Seeded synthetic click traffic as Spark jobs.

Every random draw is a pure function of ``(seed, purpose, row id)`` through
``xxhash64``, so a table of any size is generated in parallel by
``spark.range`` and comes out the same whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


# Draw purposes; each names an independent random stream.
CITY_DRAW = "city"
USER_DRAW = "user"
AD_DRAW = "ad"

# Generated user ids and ad ids: inclusive integer ranges.
USER_RANGE = (100, 105)
AD_RANGE = (1, 5)

# Milliseconds between consecutive generated clicks.
CLICK_SPACING_MS = 10

# Slots that the weight units are cut into for the lookup.
SLOTS = 4096


def draw(seed: int, purpose: str, row_id: Column | str, modulus: Column | int) -> Column:
    """Uniform integer in ``[0, modulus)`` for one row and purpose."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    m = modulus if isinstance(modulus, Column) else F.lit(modulus)
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(purpose), rid), m.cast("bigint"))


def uniform_int(seed: int, purpose: str, row_id: Column | str, low: int, high: int) -> Column:
    """Uniform integer in ``[low, high]`` (both inclusive)."""
    if low > high:
        raise ValueError("low must not exceed high")
    return F.lit(low) + draw(seed, purpose, row_id, high - low + 1)


def weight_ranges(catalogue: DataFrame, label_cols: list[str], weight_col: str = "weight") -> DataFrame:
    """Each catalogue row with its range ``low`` to ``high`` (exclusive) of weight units.

    Ranges follow each other in label order; a row of weight 0 gets none and is
    never drawn.
    """
    order = Window.orderBy(*label_cols).rowsBetween(Window.unboundedPreceding, 0)
    weight = F.col(weight_col).cast("bigint")
    upto = catalogue.select(*label_cols, weight.alias("_w"), F.sum(weight).over(order).alias("high"))
    return upto.where(F.col("_w") > 0).select(*label_cols, (F.col("high") - F.col("_w")).alias("low"), "high")


def assign_weighted(
    rows: DataFrame, catalogue: DataFrame, label_cols: list[str], seed: int, purpose: str, id_col: str = "id"
) -> DataFrame:
    """Give each row a catalogue entry with probability weight / total weight.

    Each row draws a weight unit uniformly. All units are cut into ``SLOTS``
    equal slots; a catalogue row stands in every slot that its range touches, so
    the lookup is an equi-join on the slot with a table of at most ``SLOTS`` rows
    more than the catalogue, however large the weights are.
    """
    ranges = weight_ranges(catalogue, label_cols)
    total = ranges.agg(F.max("high")).first()[0] or 1
    width = -(-total // SLOTS)
    touched = F.sequence(F.floor(F.col("low") / width), F.floor((F.col("high") - 1) / width))
    slots = ranges.withColumn("slot", F.explode(touched))
    drawn = rows.withColumn("unit", draw(seed, purpose, id_col, total)).withColumn("slot", F.floor(F.col("unit") / width))
    found = drawn.join(slots, "slot").where((F.col("unit") >= F.col("low")) & (F.col("unit") < F.col("high")))
    return found.drop("unit", "slot", "low", "high")


def weighted_cities(spark: SparkSession, cities: DataFrame, n: int, seed: int) -> DataFrame:
    """``n`` rows ``(id, city_name, area)`` with cities drawn by catalogue weight."""
    catalogue = cities.select("city_name", "area", "weight")
    return assign_weighted(spark.range(n), catalogue, ["city_name", "area"], seed, CITY_DRAW).select(
        "id", "city_name", "area"
    )


def synthetic_clicks(
    spark: SparkSession, cities: DataFrame, n: int, seed: int, start_ms: int
) -> DataFrame:
    """``n`` typed clicks ``(seq, ts_ms, area, city, user_id, ad_id)``, 10 ms apart."""
    base = weighted_cities(spark, cities, n, seed).withColumnRenamed("id", "seq")
    return base.select(
        "seq",
        (F.lit(start_ms) + F.col("seq") * CLICK_SPACING_MS).alias("ts_ms"),
        "area",
        F.col("city_name").alias("city"),
        uniform_int(seed, USER_DRAW, "seq", *USER_RANGE).cast("string").alias("user_id"),
        uniform_int(seed, AD_DRAW, "seq", *AD_RANGE).cast("string").alias("ad_id"),
    )
