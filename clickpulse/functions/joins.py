"""Joins in which null keys match each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matching(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left_semi") -> DataFrame:
    """Rows of ``left`` with (``left_semi``) or without (``left_anti``) a row of
    equal ``keys`` in ``right``; null equals null."""
    other = right.select(*[F.col(k).alias(f"_right_{k}") for k in keys])
    return left.join(other, [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys], how)
