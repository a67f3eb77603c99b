"""Content-addressed archive of web records.

``write_archive`` stores each payload once under its SHA-256 digest, and the exact
header of every WARC record in a table of its own.  ``read_archive`` joins the two,
checks each payload against its digest and restores the records byte by byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Smaller payloads are never replaced by a reference.
MIN_REVISIT_BYTES = 100
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", date: str = "2024-01-01T00:00:00Z") -> None:
    """Write one record per row to ``path``/records and each payload once to ``path``/payloads.

    Of rows with equal payloads of at least ``MIN_REVISIT_BYTES``, those with the
    smallest id are responses and the others revisit it.  A null payload is empty, a
    null URL has no target line.  Repeated rows give repeated records.
    """
    payload = F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).cast("long").alias("record"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    rows.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{path}/payloads")

    heads = rows.select("record", "url", "digest", F.octet_length("payload").alias("size"))
    firsts = heads.groupBy("digest").agg(F.min("record").alias("first"))
    heads = heads.join(firsts, "digest")
    revisit = (F.col("size") >= MIN_REVISIT_BYTES) & (F.col("record") != F.col("first"))
    revisit = F.coalesce(revisit, F.lit(False))
    target = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    length = F.lit(len(HTTP_HEAD)) + F.when(revisit, F.lit(0)).otherwise(F.col("size"))
    lines = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("record").cast("string"), F.lit("none")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), target),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), length.cast("string")), F.lit("\r\n"))
    heads.select("digest", F.encode(F.concat(lines, F.lit(HTTP_HEAD)), "UTF-8").alias("header")).write.parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records of an archive: their header fields, full payload and exact ``record`` bytes.

    Returns page (the record's id), record_type, refers_to, target, payload, digest and
    record.  A payload that doesn't match its digest ends the job with an error.
    """
    records = spark.read.schema("digest string, header binary").parquet(f"{path}/records")
    payloads = spark.read.schema("digest string, payload binary").parquet(f"{path}/payloads")
    payloads = payloads.withColumn("payload", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary")))
    head = F.decode("header", "UTF-8")

    def field(pattern: str):
        return F.nullif(F.regexp_extract(head, pattern, 1), F.lit(""))

    kind = field(r"\r\nWARC-Type: (\w+)\r\n")
    body = F.when(kind == "response", F.col("payload")).otherwise(F.encode(F.lit(""), "UTF-8"))
    return records.join(payloads, "digest").select(
        field(r"\r\nWARC-Record-ID: <urn:page:(-?\d+)>\r\n").cast("long").alias("page"), kind.alias("record_type"),
        field(r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>\r\n").cast("long").alias("refers_to"),
        field(r"\r\nWARC-Target-URI: ([^\r]*)\r\n").alias("target"), "payload", "digest",
        F.concat("header", body, F.encode(F.lit("\r\n\r\n"), "UTF-8")).alias("record"))
