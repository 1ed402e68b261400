"""Deal documents into shards of near equal size, keeping equal texts together.

Groups of equal texts are scheduled by longest processing time: in descending
size, each goes to the least loaded shard, which a heap yields. Only groups that
are large against a shard are scheduled one by one; there can be no more than
`LARGE_PER_SHARD` of them for each shard. All others are first thrown together
into `BUNDLES` bundles by a hash of the text. So the schedule has a fixed size
however many documents there are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUNDLES = 8192
LARGE_PER_SHARD = 64
#: Rows of a shard are numbered in so many parts, side by side.
SLOT_PARTS = 1024


def least_loaded(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int]]:
    """Schedule (name, size) items by longest processing time; returns (name, shard)."""
    heap = [(0, shard) for shard in range(shards)]
    placed = []
    for name, size in sorted(sizes, key=lambda item: (-item[1], item[0])):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        placed.append((name, shard))
    return placed


def shard_documents(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Give every document a shard and a place in it.

    Returns `id_column`, `size` (UTF-8 bytes of the text plus 1), `text_crc32`,
    `shard` (0 to `shards` - 1) and `slot` (0, 1, 2 ... within the shard). Shards
    have near equal total sizes unless one group of equal texts is larger than
    its share.

    NULL texts count as empty and stay together. Repeated rows and rows with
    repeated or NULL ids are kept, each in its own slot. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("same"),
    ).checkpoint()
    groups = rows.groupBy("same").agg(F.sum("size").alias("size")).checkpoint()
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = groups.filter(F.col("size") * shards * LARGE_PER_SHARD > total)
    # Bundles are named by small numbers, and large groups by numbers below zero.
    single = [(row["same"], row["size"]) for row in large.collect()]
    bundle = F.pmod(F.xxhash64("same"), F.lit(BUNDLES))
    bundles = groups.join(F.broadcast(large.select("same")), "same", "left_anti").groupBy(bundle.alias("bundle")).agg(F.sum("size").alias("size"))
    items = [(row["bundle"], row["size"]) for row in bundles.collect()] + [(-1 - i, size) for i, (_, size) in enumerate(single)]
    placed = dict(least_loaded(items, shards))

    spark = docs.sparkSession
    of_bundle = spark.createDataFrame([(b, s) for b, s in placed.items() if b >= 0], "bundle long, bundle_shard int")
    of_group = spark.createDataFrame([(same, placed[-1 - i]) for i, (same, _) in enumerate(single)], "same long, group_shard int")
    dealt = rows.join(F.broadcast(of_group), "same", "left").withColumn("bundle", bundle).join(F.broadcast(of_bundle), "bundle", "left")
    dealt = dealt.select("id", "size", "text_crc32", F.coalesce("group_shard", "bundle_shard").alias("shard"))

    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(SLOT_PARTS)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("shard", "part").count().select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "text_crc32", "size"))
    slots = dealt.withColumn("within", within).join(F.broadcast(offsets), ["shard", "part"])
    return slots.select(F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("before") + F.col("within") - 1).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards whose total bytes are near equal."""
    dealt = shard_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), 16)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
