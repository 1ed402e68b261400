"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one row in so many counts as frequent; there can be no more such keys than this.
FREQUENT_ONE_IN = 1000


def join_counted(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join of `rows` with `table`, which has one row per key and counts in `n` how many `rows` hold it.

    Rows of frequent keys stay where they are and get their few table rows by
    broadcast, so no task has to take all rows of one key. `n` is left out.
    """
    total = table.agg(F.sum("n")).first()[0] or 0
    frequent = F.broadcast(table.filter(F.col("n") * FREQUENT_ONE_IN > total).drop("n"))
    others = rows.join(frequent.select(key), key, "left_anti").join(table.drop("n"), key)
    return rows.join(frequent, key).unionByName(others)


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of a link table (`a`, `b`) with the smallest node that links reach.

    Returns (`node`, `root`) for every node that has a link to another one.
    NULL ends and self links are ignored; links may repeat and point either way.

    Each round points all larger neighbours of a node, then all smaller ones,
    at the smallest of them, which at least halves the depth of chains. Minima
    are taken by partial aggregation and handed out by `join_counted`, so a node
    with very many links never fills one task. Every round ends in a reliable checkpoint.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = links.checkpoint()
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"), F.count("*").alias("n")).checkpoint()
        larger = join_counted(both.filter("b > a"), least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n")).checkpoint()
        smaller = join_counted(larger, lowest, "a")
        hung = smaller.select("a", F.col("m").alias("b")).unionByName(
            smaller.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        )
        hung = hung.distinct().checkpoint()
        # A forest of depth one: every node has one parent, and no parent has a parent.
        parents = hung.select(F.col("b").alias("a")).distinct()
        deep = hung.join(parents, "a", "left_semi").limit(1).count()
        wide = 0 if deep else hung.groupBy("a").count().filter("count > 1").limit(1).count()
        links = hung
        if not deep and not wide:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
