"""Turns raw documents into packed training sequences in five stages.

Each stage takes the session, the documents that the stage before kept and the folder of the
corpus tables. All but the last return documents with the same columns, whatever other columns
there are. Documents are told apart by their row, so null and repeated ids are kept and judged like all
others; only labels find their document by its id. Null texts count as empty. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm import decontamination, packing, quality, secrets, signature_trees
from txnlake.llm.queries import corpus_table, rank_vocabulary, word_vocabulary
from txnlake.session import new_run_dir


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a number of their own in place of ``doc_id``, which may be null or repeated.

    The number follows from a row's place in the written files that ``docs`` is read from.
    """
    return docs.withColumn("doc_id", F.monotonically_increasing_id())


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents whose own numbers are not in ``gone``."""
    numbered = docs.withColumn(_NUMBER, F.monotonically_increasing_id())
    return numbered.join(gone.select(F.col("doc_id").alias(_NUMBER)), _NUMBER, "left_anti").select(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier takes for junk or toxic."""
    model = quality.train_quality_model(docs, corpus_table(spark, folder, "labels"))
    return quality.score_quality(docs, model, prefix=_NUMBER).where(f"{_NUMBER}keep").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents connected by a similarity of 0.8 in five-word shingles, keep one. Texts without words all stay."""
    groups = signature_trees.similar_documents(_keyed(docs))
    return _without(docs, groups.where("component_id <> doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with other numbers, names or units."""
    return _without(docs, decontamination.find_benchmark_items(_keyed(docs), corpus_table(spark, folder, "benchmark")).select("doc_id").distinct())


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace passwords, keys and other random strings; every document stays."""
    docs = docs.withColumn("text", secrets.redacted(F.col("text"), rank_vocabulary()))
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each document's tokens their place in sequences of 2048."""
    return packing.pack_documents(docs, word_vocabulary())


#: Begins the names of columns that exist only within a stage.
_NUMBER = "__stage_"

STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each result is written before the next stage reads it."""
    path = new_run_dir(spark, "corpus-pipeline")
    docs = corpus_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
