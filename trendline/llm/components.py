"""Connected components of a link table, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendline.session import work_path


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back. A checkpoint would
    carry the partitioning and order of every earlier turn into the next plan, and planning
    time would double with each turn."""
    path = work_path(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _rank(col: str, turn: int) -> Column:
    """Smallest id first in even turns, which collapses stars; a fresh shuffle in odd
    turns, which halves long chains."""
    return F.xxhash64(F.col(col), F.lit(turn)) if turn % 2 else F.col(col)


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id reachable.

    In each turn every id moves to the first of itself and its neighbours, and
    links are redrawn between the places moved to, until none are left. The
    number of turns grows with the logarithm of the largest component. Tables
    joined on a popular id are written first, so that Spark can split it.
    """
    level = cut(links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    moves = []
    while not level.isEmpty():
        turn = len(moves)
        near = (level.union(level.select("b", "a")).groupBy("a")
                .agg(F.min_by("b", _rank("b", turn)).alias("near")))
        moves.append(cut(near.select(F.col("a").alias("id"), F.when(_rank("a", turn) < _rank("near", turn), F.col("a")).otherwise(F.col("near")).alias("to"))))
        left, right = (moves[-1].select(F.col("id").alias(c), F.col("to").alias(f"to_{c}")) for c in "ab")
        moved = level.join(left, "a").join(right, "b").filter("to_a <> to_b")
        level = cut(moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
    if not moves:
        return level.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = moves.pop()
    while moves:
        later = found.select(F.col("id").alias("to"), F.col("to").alias("end"))
        found = cut(moves.pop().join(later, "to", "left").select("id", F.coalesce("end", "to").alias("to")))
    smallest = cut(found.groupBy("to").agg(F.min("id").alias("component")))
    return found.join(smallest, "to").select("id", "component")
