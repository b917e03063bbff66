"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import written_once


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node that it can reach: ``node``, ``component``.

    ``links`` has the columns ``a`` and ``b`` of one integer type. Links with a null end and
    from a node to itself are left out, so a node without others has no row. Each round rewires
    all links of a node to the smallest node around it, first upwards and then downwards, which
    ends in one star for each component after a number of rounds that grows with the logarithm
    of the longest path. The rounds only join and aggregate, and each starts from written files.
    """
    stars = written_once(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _fingerprint(stars)
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(lowest, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("x"))
        stars = written_once(down.select("x.a", F.col("x.m").alias("b")).where("a <> b").distinct(), "links")
        before, state = state, _fingerprint(stars)
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
