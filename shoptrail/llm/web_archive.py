"""Content-addressed web archive.

An archive is two tables. ``payloads`` holds each distinct payload once, under
its SHA-256 digest. ``records`` holds the exact header bytes of every record
with the digest of the payload it stands for. A join puts the original records
together again, and a digest computed anew from the stored bytes must equal
their key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads of fewer bytes are written in full each time.
LEAST_SHARED_BYTES = 1000

_END = "\r\n"


#: The profile of a revisit whose payload has the digest of an earlier one.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(*lines: tuple[str, Column]) -> Column:
    """Header lines of a record as one text; lines with a null value are left out."""
    parts = [F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_END)) for name, value in lines]
    return F.concat(F.lit(f"WARC/1.1{_END}"), *[F.coalesce(part, F.lit("")) for part in parts], F.lit(_END))


def to_records(pages: DataFrame, captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """WARC records of web pages (page_id, url, html): headers, payload and digest for each row.

    Of records with equal payloads of at least 1000 bytes, that with the
    largest page_id is the response and the others are revisits that refer to
    it; rows that repeat this page_id are responses too. Smaller payloads are
    all responses. A null html is an empty payload. A null page_id counts as
    smaller than any other. ``captured`` is the WARC-Date of all records, a UTC
    time; pages don't tell when they were fetched, and the current time would
    make reruns differ.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"), F.sha1(payload).alias("sha1"), F.octet_length(payload).alias("bytes"))
    keep = (
        pages.select("page_id", F.sha2(payload, 256).alias("_digest"), F.octet_length(payload).alias("_bytes"))
        .filter(F.col("_bytes") >= LEAST_SHARED_BYTES)
        .groupBy("_digest").agg(F.max("page_id").alias("original"), F.count("*").alias("_n")).filter("_n > 1").drop("_n")
    )
    rows = rows.join(keep, F.col("digest") == F.col("_digest"), "left")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    record_id = lambda of: F.concat(F.lit("<urn:page:"), of.cast("string"), F.lit(">"))
    url = F.regexp_replace("url", r"[\r\n]", "%0A")
    headers = _header(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", record_id(F.col("page_id"))),
        ("WARC-Date", F.lit(captured)),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        ("WARC-Profile", F.when(revisit, F.lit(SAME_PAYLOAD))),
        ("WARC-Refers-To", F.when(revisit, record_id(F.col("original")))),
        ("Content-Type", F.lit("text/html; charset=utf-8")),
        ("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("bytes"))),
    )
    return rows.select(headers.cast("binary").alias("headers"), "digest", "payload")


def write_archive(records: DataFrame, path: str) -> None:
    """Store records (headers, digest, payload) as the two tables under ``path``, which must be new."""
    records.select("headers", "digest").write.parquet(f"{path}/records")
    # equal digests meet one row at most from each task; the payload follows its digest
    records.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The original records: headers, digest and payload. Fails if a stored payload is missing or not what its digest says."""
    records, stored = spark.read.parquet(f"{path}/records"), spark.read.parquet(f"{path}/payloads")
    checked = stored.select(F.col("digest").alias("_digest"), F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).alias("payload"))
    wrong = F.raise_error(F.concat(F.lit("no sound payload is stored for "), F.col("digest"))).cast("binary")
    return records.join(checked, F.col("digest") == F.col("_digest"), "left").select("headers", "digest", F.coalesce("payload", wrong).alias("payload"))


def header_value(name: str) -> Column:
    """The value of a header line of a record; null if the record has none. Only line feeds end lines, as some urls hold other line breaks."""
    found = F.regexp_extract(F.col("headers").cast("string"), f"(?md)^{name}: ([^\r\n]*)\r?$", 1)
    return F.when(found != "", found)
