"""A content-addressed web archive: each distinct payload once, each record's header by itself.

An archive is a folder with two Parquet tables. ``payloads`` (sha256, payload, holder) keeps
one copy of every payload under its SHA-256 digest; ``holder`` is the page whose record is
its response. ``records`` (sha256, header) keeps the exact WARC/1.1 header of every page.
Joining them on the digest gives the original records back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_END = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32(hexadecimal: Column) -> Column:
    """Upper-case base32 of a 40-digit hexadecimal column: each ten digits are eight of base32."""
    groups = [F.lpad(F.conv(F.substring(hexadecimal, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null; line ends in it are percent-encoded."""
    value = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_END)), F.lit(""))


def _page(value: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), value.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, path: str, date: str, min_revisit_bytes: int = 0,
                  id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> None:
    """Archive every page's UTF-8 html; ``date`` is the records' WARC-Date.

    Of the pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the
    largest id is a response and the others revisit it; pages with smaller payloads are all
    responses. A null html is an empty payload. Repeated rows give repeated records. A page
    without an id revisits the response of its payload if another page has one, and is a
    response itself if not. Other columns are ignored.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).alias("page"), F.col(url_column).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("sha256", F.sha2("payload", 256))
    (rows.groupBy("sha256").agg(F.any_value("payload").alias("payload"), F.max("page").alias("holder"))
     .write.option("compression", "zstd").parquet(f"{path}/payloads"))
    stored = spark.read.parquet(f"{path}/payloads").select(
        "sha256", "holder", F.length("payload").alias("size"), base32(F.sha1("payload")).alias("sha1"))
    revisits = (F.col("size") >= min_revisit_bytes) & F.col("holder").isNotNull() & ~F.col("page").eqNullSafe(F.col("holder"))
    header = F.concat(
        F.lit(f"WARC/1.1{_END}WARC-Type: "), F.when(revisits, "revisit").otherwise("response"), F.lit(_END),
        _field("WARC-Record-ID", _page(F.col("page"))), _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Refers-To", F.when(revisits, _page(F.col("holder")))),
        _field("WARC-Profile", F.when(revisits, _PROFILE)),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        _field("Content-Type", F.lit("text/html; charset=utf-8")),
        _field("Content-Length", F.when(revisits, 0).otherwise(F.col("size"))), F.lit(_END))
    # Both sides are read from tables, so a payload that a third of the pages share can be split.
    (rows.select("page", "url", "sha256").join(stored, "sha256").select("sha256", header.alias("header"))
     .write.option("compression", "zstd").parquet(f"{path}/records"))


def read_archive(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """All records of an archive, restored by joining headers and payloads.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, the full ``payload``, its
    ``payload_bytes`` and ``payload_digest`` (bare base32 SHA-1), and ``record``: the bytes of
    the WARC record. A stored payload that does not match its digest raises an error.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    sound = F.when(F.sha2("payload", 256) == F.col("sha256"), base32(F.sha1("payload")))
    payloads = payloads.select(
        "sha256", "payload", F.length("payload").cast("long").alias("payload_bytes"),
        F.coalesce(sound, F.raise_error(F.concat(F.lit("damaged payload "), "sha256")).cast("string"))
        .alias("payload_digest"))

    def value(pattern: str) -> Column:
        return F.nullif(F.regexp_extract("header", f"\r\n{pattern}\r\n", 1), F.lit(""))

    kind = value("WARC-Type: (.*?)")
    body = F.when(kind == "response", F.col("payload")).otherwise(F.lit(b""))
    return spark.read.parquet(f"{path}/records").join(payloads, "sha256").select(
        value("WARC-Record-ID: <urn:page:(.*?)>").cast(id_type).alias("page_id"),
        value("WARC-Target-URI: (.*?)").alias("url"), kind.alias("record_type"),
        value("WARC-Refers-To: <urn:page:(.*?)>").cast(id_type).alias("refers_to"),
        "payload", "payload_bytes", "payload_digest",
        F.concat(F.col("header").cast("binary"), body, F.lit(b"\r\n\r\n")).alias("record"))
