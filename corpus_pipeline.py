"""Clean a document corpus and pack it into training sequences, stage by stage.

Every stage reads all that the one before kept, and is written as Parquet below
the shared folder that `spark.checkpoint.dir` names, so a lost executor costs no
more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm import decontaminate, minhash, packing, quality, toxicity
from leadlake.session import new_run_folder


def _key(docs: DataFrame) -> str:
    """A column name that the documents do not have."""
    name = "row_key"
    while name in docs.columns:
        name += "_"
    return name


def _named(docs: DataFrame) -> DataFrame:
    """Documents with a key that equal rows share; it stands for the id, as that may be NULL or repeated."""
    return docs.withColumn(_key(docs), F.xxhash64(*docs.columns))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose key is not among the rejected ones."""
    key = _key(docs)
    return _named(docs).join(rejected.select(key).distinct(), key, "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.fit_toxicity(docs, toxicity.training_labels(spark, tables_dir))
    scores = toxicity.score_toxicity(_named(docs), model, id_column=_key(docs))
    return _without(docs, scores.filter("toxicity >= 0.5"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely junk than good."""
    weights = quality.fit_quality(docs, quality.training_labels(spark, tables_dir))
    scores = quality.score_quality(_named(docs), weights, id_column=_key(docs))
    return _without(docs, scores.filter("quality < 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    groups = minhash.near_duplicates(_named(docs), id_column=_key(docs))
    kept = _without(docs, groups.filter("not kept"))
    # Repeated rows share a key, and so are kept or dropped together.
    return _named(kept).dropDuplicates([_key(docs)]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a notable share of benchmark passages."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = decontaminate.benchmark_overlap(_named(docs), benchmark, id_column=_key(docs))
    return _without(docs, found.filter("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
