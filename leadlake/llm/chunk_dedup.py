"""Exact duplicates among documents, found by comparing recipes of content-defined chunks.

A text is cut where its own content says so, so equal passages give equal chunks
wherever they stand. Each chunk has a 128-bit identifier, and the ordered list of
identifiers is the text's recipe. Equal recipes mean equal texts once it is
verified that no two different chunks share an identifier; for this, one copy of
each chunk is moved, and long documents never are. The recipes are compared in
the same way. All of it runs as built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A chunk ends at the first end of a sentence behind its 256th character whose next letters repeat one of
#: them, and after 8,192 characters at the latest.
CHUNK = r"(?s).{256,8192}?[.!?\x{3002}\n](?=..(.).{0,3}\1)|.{1,8192}"
#: A group with more than one row in so many is joined by broadcast; there are no more such groups than this.
FREQUENT_ONE_IN = 1000

#: The query's result as DuckDB SQL over `documents`.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def content_print(value: Column, seed: int) -> Column:
    """A 128-bit identifier of a text or an array; another seed gives another one."""
    return F.struct(F.xxhash64(F.lit(2 * seed), value).alias("a"), F.xxhash64(F.lit(2 * seed + 1), value).alias("b"))


def verified_seed(values: DataFrame, identify: Callable[[Column, int], Column]) -> int:
    """The first seed with which no two different entries of the column `value` share an identifier."""
    for seed in count():
        distinct = values.select(identify(F.col("value"), seed).alias("print"), "value").distinct()
        if distinct.groupBy("print").count().filter("count > 1").limit(1).count() == 0:
            return seed
    raise AssertionError("unreachable")


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", identify: Callable[[Column, int], Column] = content_print
) -> DataFrame:
    """Group documents with identical texts and keep the one with the largest id of each group.

    Returns one row per document: `id_column`, `keep_id` (the id of the row that
    stays), `group_size`, `kept` and `text_sha256` (of the text in UTF-8).

    A NULL text counts as empty, and texts are compared without any change, however
    long. Exactly one row of a group is kept, also among rows with repeated ids; a
    row with a NULL id stays only if its group has no other. An empty table gives
    no rows. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    chunks = F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0))
    seed = verified_seed(texts.select(F.explode(chunks).alias("value")), identify)
    recipe = F.transform(chunks, lambda chunk: identify(chunk, seed))
    recipes = texts.select("id", recipe.alias("value"), F.sha2("text", 256).alias("text_sha256")).checkpoint()

    seed = verified_seed(recipes.select("value"), identify)
    rows = recipes.select("id", identify(F.col("value"), seed).alias("same"), "text_sha256", F.monotonically_increasing_id().alias("row"))
    groups = rows.groupBy("same").agg(F.count(F.lit(1)).alias("group_size"), F.max(F.struct("id", "row")).alias("best")).checkpoint()
    frequent = F.broadcast(groups.filter(F.col("group_size") * FREQUENT_ONE_IN > recipes.count()))
    rare = rows.join(frequent, "same", "left_anti").join(groups, "same")
    return (
        rows.join(frequent, "same")
        .unionByName(rare)
        .select(F.col("id").alias(id_column), F.col("best.id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")
    )


def document_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical texts among all documents."""
    return exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
