"""From raw documents to packed training sequences.

Toxic documents are rejected, exact and near duplicates are reduced to one
document each, the sources are mixed to their weights, and the mixture is packed
into sequences. ``STAGES`` lists the steps; each takes ``(spark, docs, root)``, where ``root`` is
the folder of the corpus tables, and its result is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.exact_duplicates import exact_duplicates
from tickwise.llm.jobs import vocabulary_path
from tickwise.llm.mixing import mix_sources
from tickwise.llm.near_duplicates import near_duplicates
from tickwise.llm.packing import pack_documents
from tickwise.llm.toxicity import drop_toxic, fit_toxicity
from tickwise.session import work_folder


def reject_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity classifier, fitted on all labels, doesn't reject."""
    return drop_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet")))


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a ``_number`` of its own for each row, as doc_ids can repeat or be missing.

    The rows are stored, so that every later read finds the same numbers.
    """
    path = work_folder(spark, "numbered")
    docs.withColumn("_number", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def _keep_one(rows: DataFrame, groups: DataFrame, chosen: Column) -> DataFrame:
    """``rows`` with only the ``chosen`` number of each group in ``groups(_number, _group)``."""
    members = rows.select("_number", F.col("doc_id").cast("long").alias("doc_id")).join(groups, "_number").checkpoint()
    # Joined by number, which no two rows share, so that a large group is spread over all tasks.
    stays = members.groupBy("_group").agg(chosen.alias("_number")).select("_number")
    dropped = members.select("_number").join(stays, "_number", "left_anti")
    return rows.join(dropped, "_number", "left_anti")


def keep_one_of_each_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each text, that with the largest doc_id."""
    rows = _numbered(spark, docs)
    groups = exact_duplicates(rows.select(F.col("_number").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_number"), F.col("keep_id").alias("_group"))
    return _keep_one(rows, groups, F.max(F.struct("doc_id", "_number"))["_number"]).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group whose shingles of five words agree to 80 percent, that with the smallest doc_id."""
    rows = _numbered(spark, docs)
    groups = near_duplicates(rows.select(F.col("_number").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_number"), F.col("component_id").alias("_group"))
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_number"))["_number"]
    return _keep_one(rows, groups, smallest).select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each row as often as the mixture takes it, at most twice; a part that it takes counts as a whole."""
    rows = _numbered(spark, docs)
    _, taken = mix_sources(rows, number="_number")
    turns = taken.filter("taken > 0").select(
        F.col("row").alias("_number"), F.ceil(F.col("taken") / F.col("size")).alias("_turns"))
    return (rows.join(turns, "_number")
            .withColumn("_turn", F.explode(F.sequence(F.lit(1), F.col("_turns")))).select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every piece of every document, and its place in a training sequence."""
    return pack_documents(docs, vocabulary_path(), with_ids=True)


STAGES = [
    ("toxicity", reject_toxic),
    ("exact duplicates", keep_one_of_each_text),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mixing", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``, storing each result on the shared work folder."""
    folder = work_folder(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
