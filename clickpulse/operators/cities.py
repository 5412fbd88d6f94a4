"""Match loosely written city names to the city catalogue."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normal_name(name: Column | str) -> Column:
    """A name in Unicode form NFC, without white space around it, in lower case."""

    def normal(names: pd.Series) -> pd.Series:
        return names.map(lambda n: None if n is None else unicodedata.normalize("NFC", n).strip().lower())

    return F.pandas_udf(normal, "string")(name)


def official_cities(spellings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``city, city_name, area``: each distinct ``city`` of ``spellings`` that the catalogue knows.

    Of several catalogue cities with one normal name, the one spelled exactly
    so wins, else the first by name. Names are normalized once per spelling.
    """
    known = catalogue.select("city_name", "area").distinct().withColumn("normal", normal_name("city_name"))
    found = spellings.select("city").distinct().withColumn("normal", normal_name("city")).join(known, "normal")
    best = F.min_by(F.struct("city_name", "area"), F.struct(F.col("city") != F.col("city_name"), "city_name"))
    return found.groupBy("city").agg(best.alias("best")).select("city", "best.*")


def conform_cities(clicks: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Typed clicks with ``official``, a struct of the catalogue's ``city_name`` and ``area``, null for unknown cities."""
    official = official_cities(clicks, catalogue).select("city", F.struct("city_name", "area").alias("official"))
    return clicks.join(official, "city", "left")
