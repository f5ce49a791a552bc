"""Influence in a directed network: a link from an influential member counts for more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.text import mentions
from agora.operators.common import written


def mention_links(posts: DataFrame) -> DataFrame:
    """``(source, target)``: each pair of different handles where a post of the first mentions the second."""
    return (posts.select(F.lower("handle").alias("source"), F.explode(F.array_distinct(mentions("text"))).alias("target"))
            .where("source != target").distinct())


def posters_and_mentioned(posts: DataFrame) -> DataFrame:
    """``(member)``: every handle that posts or is mentioned."""
    return (posts.select(F.explode(F.array_append(F.array_distinct(mentions("text")), F.lower("handle"))).alias("member"))
            .distinct())


def influence(links: DataFrame, members: DataFrame, *, damping: float = 0.85, tolerance: float = 1e-10,
              steps: int = 5) -> DataFrame:
    """``(member, influence)``: the share of time that a random walk over the links spends at each member.

    The walk follows a random link of its member with chance ``damping``; otherwise, and
    where a member has no links, it jumps to any member.  ``links`` holds distinct pairs
    ``(source, target)`` of ``members``, and influence sums to 1.

    Members without links would need their sum in every step.  Instead the walk stops at
    them, and the result is scaled to 1 at the end, which gives the same shares (Del
    Corso, Gulli and Romani, "Fast PageRank computation via a sparse linear system", 2005).
    So ``steps`` steps run as one query, each a join and a sum that is pre-aggregated where
    the links are read: a member with very many links arrives as a few partial sums.  The
    walk ends when a step moves no more than ``tolerance`` of the total.  Members are numbered,
    so that the steps shuffle no names.
    """
    numbered = written(members.where("member is not null").withColumn("id", F.monotonically_increasing_id()),
                       "influence-members")
    out = links.groupBy("source").agg(F.count("*").alias("out"))
    shares = written(links.join(out, "source")
                     .join(numbered.select(F.col("member").alias("source"), F.col("id").alias("from")), "source")
                     .join(numbered.select(F.col("member").alias("target"), F.col("id").alias("to")), "target")
                     .select("from", "to", (damping / F.col("out")).alias("share")), "influence-links")
    start = numbered.select("id", F.lit(1.0).alias("weight"))
    weights = start
    while True:
        for _ in range(steps):
            before = weights
            passed = (shares.join(before.select(F.col("id").alias("from"), "weight"), "from")
                      .select(F.col("to").alias("id"), (F.col("share") * F.col("weight")).alias("weight")))
            weights = passed.union(start).groupBy("id").agg(F.sum("weight").alias("weight"))
        moved = weights.join(before.withColumnRenamed("weight", "before"), "id")
        weights = written(moved, "influence")
        total, change = weights.agg(F.sum("weight"), F.sum(F.abs(F.col("weight") - F.col("before")))).first()
        if total is None or change <= tolerance * total:
            return weights.join(numbered, "id").select("member", (F.col("weight") / F.lit(total)).alias("influence"))
        weights = weights.drop("before")
