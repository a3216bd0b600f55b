"""A content-addressed WARC archive: payload bytes are stored once, records as headers.

``payloads`` holds each distinct payload under its SHA-256 digest. ``records``
holds every record's exact header bytes and the digest of its payload. A
record is rebuilt as its header, a blank line, its payload unless it revisits
an earlier one, and the record's end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE = "\r\n"
#: Headers' date: a page has none of its own, and equal archives have equal bytes.
WRITTEN = "2026-01-01T00:00:00Z"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest as archives write it: 32 upper-case characters, five bits each."""
    digits = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.lpad(F.conv(F.substring(F.sha1(payload), i * 5 + 1, F.lit(5)), 16, 32), 4, "0"))
    return F.translate(F.concat_ws("", digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))


def _unnamed_id() -> Column:
    """The record id of a page without a page_id, from its url and payload."""
    return F.concat(F.lit("<urn:sha256:"), F.sha2(F.concat_ws(" ", "digest", "url"), 256), F.lit(">"))


def write(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write a record for each page (page_id, url, html) below ``folder``.

    The payload is the html in UTF-8, empty for null. Of records with equal
    payloads of at least ``least_bytes`` bytes, that with the smallest page_id
    is a response and the others revisit it; smaller payloads are all
    responses, and so is every page without a page_id. Line breaks in a url
    are written as spaces.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumns({"digest": F.sha2("payload", 256), "sha1": base32_sha1(F.col("payload")), "bytes": F.octet_length("payload").cast("bigint")})
    heads = pages.select("page_id", "url", "digest", "sha1", "bytes")
    firsts = heads.groupBy("digest").agg(F.min("page_id").alias("first"))
    joined = heads.join(firsts, "digest")
    revisit = (F.col("bytes") >= least_bytes) & (F.col("page_id") != F.col("first"))
    lines = [
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), F.coalesce(_record_id(F.col("page_id")), _unnamed_id())), F.lit(f"WARC-Date: {WRITTEN}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), "[\r\n]+", " ")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("first")))),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("bytes")).cast("string"))]
    header = F.concat(F.concat_ws(LINE, *lines), F.lit(LINE)).cast("binary")
    joined.select("page_id", header.alias("header"), "digest").write.parquet(f"{folder}/records")
    kept = pages.join(firsts.select(F.col("first").alias("page_id")), "page_id", "left_semi")
    # Payloads that only pages without an id have.
    unnamed = pages.where("page_id IS NULL").join(firsts.where("first IS NULL"), "digest", "left_semi")
    kept = kept.select("digest", "payload").union(unnamed.select("digest", "payload").dropDuplicates(["digest"]))
    kept.write.option("compression", "zstd").parquet(f"{folder}/payloads")


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with what its header says, its payload's verified size and digest, and its exact bytes.

    Columns: page_id, record_type, refers_to, payload_bytes, payload_digest
    and ``record``. A stored payload that no longer has its digest raises an
    error. Columns that are not selected cost nothing.
    """
    payloads = spark.read.parquet(f"{folder}/payloads")
    sound = F.sha2("payload", 256) == F.col("digest")
    payloads = payloads.select(
        F.when(sound, F.col("digest")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))).alias("digest"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"), "payload")
    payloads = payloads.dropDuplicates(["digest"])  # repeated pages store theirs repeatedly
    records = spark.read.parquet(f"{folder}/records")
    header = F.decode("header", "UTF-8")
    field = lambda name, value: F.regexp_extract(header, f"\n{name}: {value}\r\n", 1)
    refers_to = F.nullif(field("WARC-Refers-To", "<urn:page:(.*)>"), F.lit(""))
    end = F.encode(F.lit(LINE), "UTF-8")
    records = records.withColumns({"record_type": field("WARC-Type", "(.*)"), "refers_to": refers_to.cast(records.schema["page_id"].dataType)})
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit("").cast("binary"))
    return records.join(payloads, "digest").select(
        "page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", F.concat("header", end, body, end, end).alias("record"))
