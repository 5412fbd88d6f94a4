"""Which ads reach the same users.

Shared users are counted from each user's list of ads. Most users click few ads,
and all pairs of those are counted directly. Users with very many ads would make
far more pairs, so they are numbered in groups of 64: an ad then holds one bit a
user, and a pair of ads takes one comparison for 64 users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _light_pairs(members: DataFrame) -> DataFrame:
    """Pairs of ads of each user and the number of users they come from."""
    lists = members.groupBy("user_id").agg(F.sort_array(F.collect_list("ad_id")).alias("ads"))
    first = lists.select("ads", F.posexplode("ads").alias("at", "ad_a"))
    pairs = first.select("ad_a", F.explode(F.slice("ads", F.col("at") + 2, F.size("ads"))).alias("ad_b"))
    return pairs.groupBy("ad_a", "ad_b").agg(F.count(F.lit(1)).alias("shared"))


def _heavy_pairs(members: DataFrame, groups: int, parts: int) -> DataFrame:
    """The same from bitmaps of users; ``parts`` spreads the ads of a group over tasks."""
    group = F.pmod(F.xxhash64("user_id"), F.lit(groups))
    number = F.row_number().over(Window.partitionBy("group").orderBy("user_id")) - 1
    users = (
        members.select("user_id")
        .distinct()
        .withColumn("group", group)
        .withColumn("number", number)
        .select("user_id", "group", F.floor(F.col("number") / 64).alias("word"), F.expr("shiftleft(1L, number % 64)").alias("bit"))
    )
    bitmaps = members.join(users, "user_id").groupBy("group", "word", "ad_id").agg(F.bit_or("bit").alias("bits"))
    left = bitmaps.select("group", "word", F.pmod(F.xxhash64("ad_id"), F.lit(parts)).alias("part"), F.col("ad_id").alias("ad_a"), F.col("bits").alias("bits_a"))
    right = bitmaps.select("group", "word", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.col("ad_id").alias("ad_b"), F.col("bits").alias("bits_b"))
    both = F.col("bits_a").bitwiseAND(F.col("bits_b"))
    pairs = left.join(right, ["group", "word", "part"]).where((F.col("ad_a") < F.col("ad_b")) & (both != 0))
    return pairs.groupBy("ad_a", "ad_b").agg(F.sum(F.bit_count(both)).alias("shared"))


def audience_overlap(clicks: DataFrame, many_ads: int = 100, groups: int = 16, parts: int = 8) -> DataFrame:
    """Pairs of ads that share users: ``ad_a, ad_b, shared_users, users_a, users_b, overlap``.

    An ad's audience is the set of users that clicked it at all, and
    ``overlap`` the shared part of both audiences together. ``ad_a`` comes
    first in binary order. Users with more than ``many_ads`` ads are counted by
    bitmaps, in ``groups`` numbered apart from each other.
    """
    members = clicks.select("user_id", "ad_id").distinct()
    sizes = members.groupBy("user_id").agg(F.count(F.lit(1)).alias("ads"))
    sized = members.join(sizes, "user_id")
    pairs = _light_pairs(sized.where(F.col("ads") <= many_ads)).unionByName(
        _heavy_pairs(sized.where(F.col("ads") > many_ads).select("user_id", "ad_id"), groups, parts)
    )
    shared = pairs.groupBy("ad_a", "ad_b").agg(F.sum("shared").alias("shared_users"))
    audience = members.groupBy("ad_id").agg(F.count(F.lit(1)).alias("users"))
    of_a, of_b = (audience.select(F.col("ad_id").alias(f"ad_{x}"), F.col("users").alias(f"users_{x}")) for x in "ab")
    either = F.col("users_a") + F.col("users_b") - F.col("shared_users")
    return shared.join(of_a, "ad_a").join(of_b, "ad_b").select(
        "ad_a", "ad_b", "shared_users", "users_a", "users_b", (F.col("shared_users") / either).alias("overlap")
    )
