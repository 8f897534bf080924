"""The operators applied to the corpus tables of a folder, with production parameters."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm import (decontamination, masked_lm, packing, quality, repeated_passages, search, secrets, signature_trees,
                         token_archive, url_filter, vector_codes, warc)
from txnlake.llm.staging import staged
from txnlake.session import new_run_dir

#: Sites that are allowed or blocked whatever their address looks like; the longest fitting one decides.
SITE_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
              ("block", "com/de/"))

#: The folder that holds this package.
_CODE = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    # Python workers import this package too; unless told otherwise, from where the driver found it.
    spark.sparkContext.environment.setdefault("PYTHONPATH", _CODE)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_vocabulary() -> str:
    """The vocabulary file that packing and token archives use, in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents' tokens in training sequences of 2048."""
    return packing.pack_documents(corpus_table(spark, folder, "documents"), word_vocabulary())


def archived_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of every document's ids, read back from a written archive."""
    path = new_run_dir(spark, "token-archive")
    token_archive.write_archive(corpus_table(spark, folder, "documents"), path, word_vocabulary())
    return (token_archive.read_archive(spark, path)
            .select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")))


def rank_vocabulary() -> str:
    """The rank file that the search for random strings uses, in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record, read back from a written content-addressed web archive."""
    path = new_run_dir(spark, "web-archive")
    warc.write_archive(corpus_table(spark, folder, "pages"), path, date="2024-01-01T00:00:00Z")
    return warc.read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and places of the secrets in every document."""
    found = corpus_table(spark, folder, "documents").select(
        "doc_id", secrets.secret_spans(F.col("text"), rank_vocabulary()).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")
    base = F.filter("found", lambda s: s.kind != "random")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"), F.sha2(secrets.listed(base), 256).alias("base_sha256"),
        secrets.listed(F.col("found")).alias("spans"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return signature_trees.similar_documents(corpus_table(spark, folder, "documents"), percent=85, shingle_words=4)


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What removing all repeated passages of 35 words leaves of every document."""
    kept = repeated_passages.remove_repeated_passages(corpus_table(spark, folder, "documents"), length=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other numbers, names or units."""
    return decontamination.find_benchmark_items(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents from classifiers of their content and their layout."""
    documents = corpus_table(spark, folder, "documents")
    model = quality.train_quality_model(documents, corpus_table(spark, folder, "labels"))
    return quality.score_quality(documents, model).select("doc_id", "content_score", "layout_score", "quality", "keep")


def similar_by_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents with the highest BM25 score for every hundredth document's text."""
    documents = corpus_table(spark, folder, "documents")
    return search.search(documents, documents.where("doc_id % 100 = 0"), k=10)


def likely_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a masked language model of the whole corpus finds every document."""
    documents = corpus_table(spark, folder, "documents")
    return masked_lm.score_likelihood(documents, masked_lm.train_masked_model(documents))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as 16 bytes, with its error and the summed error of all vectors of its label."""
    codes, books = vector_codes.compress_vectors(corpus_table(spark, folder, "embeddings"), parts=16, entries=64, rounds=2)
    salts = 16  # a label that very many vectors carry is met by as many tasks
    by_label = staged(codes.groupBy("label").agg(F.sum(F.col("error").cast("decimal(38,0)")).try_cast("bigint").alias("label_error")),
                      "label-errors")
    by_label = by_label.select(F.col("label").alias("of"), "label_error", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"))
    coded = codes.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(salts)).cast("int"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of")) & (F.col("part") == F.col("salt"))).select(
        "vec_id", F.array_join(F.transform("codes", lambda code: F.lower(F.lpad(F.hex(code), 2, "0"))), "").alias("code"),
        "error", "label_error",
        F.lit(hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()).alias("codebooks_sha256"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages' addresses may be used, by the site rules and the vocabulary of unwanted terms."""
    return url_filter.judge_urls(corpus_table(spark, folder, "pages"), SITE_RULES)
