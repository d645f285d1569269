"""Content-addressed web archive: each payload stored once, each record's headers kept apart.

An archive is a folder with two tables:

``payloads``: digest (SHA-256, hex), payload (bytes). One row per distinct payload.
``records``: record_id, page_id, record_type, refers_to, digest, header. The header is the
record's exact text up to the payload, so header + payload + CRLF CRLF is the record.

The tables go through Spark's own writers and readers, so an archive can live in any
store that Spark reaches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msgstats.llm.shared import stored

#: What the standard calls a revisit whose payload is the same.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CRLF = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 digest, as WARC headers write it."""
    hexadecimal = F.sha1(payload)
    # Ten hex digits are 40 bits, which are eight digits of base 32.
    parts = [F.lpad(F.conv(F.substring(hexadecimal, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page: Column, row: Column) -> Column:
    page = F.coalesce(page.cast("string"), F.lit("none"))
    return F.concat(F.lit("<urn:record:"), page, F.lit("-"), row.cast("string"), F.lit(">"))


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    smallest_revisit: int = 0,
) -> None:
    """Archive ``pages`` (page_id, url, html) below ``path``, a folder that must not exist yet.

    Of pages with equal payloads of ``smallest_revisit`` bytes or more, the one with the
    smallest page_id becomes a response and the others revisit it; a NULL page_id comes
    last, and of fully repeated rows one is the response. A NULL html is an empty
    payload, a NULL url becomes ``urn:page:<page_id>``, and line breaks in a url are
    percent-encoded. Other columns are ignored.

    Payloads are deduplicated before they are shuffled. The records are narrow: hot
    payloads meet in a join that adaptive execution can split.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    hashed.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")

    size = F.octet_length("payload")
    facts = stored(
        hashed.select(
            "page_id",
            "url",
            "digest",
            size.alias("size"),
            base32_sha1(F.col("payload")).alias("sha1"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "archive-facts",
    )
    order = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "row")
    firsts = (
        facts.where(F.col("size") >= smallest_revisit)
        .groupBy("digest")
        .agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("digest", "first")
    )
    typed = facts.join(firsts, "digest", "left").withColumn(
        "revisit", F.col("first").isNotNull() & (F.col("first.row") != F.col("row"))
    )
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    url = F.coalesce(url, F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none"))))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}Content-Length: "),
        F.col("size").cast("string"),
        F.lit(_CRLF * 2),
    )
    header = F.concat(
        F.lit(f"WARC/1.1{_CRLF}WARC-Type: "),
        F.when(F.col("revisit"), "revisit").otherwise("response"),
        F.lit(f"{_CRLF}WARC-Record-ID: "),
        _record_id(F.col("page_id"), F.col("row")),
        F.lit(f"{_CRLF}WARC-Date: {captured_at}{_CRLF}WARC-Target-URI: "),
        url,
        F.lit(f"{_CRLF}WARC-Payload-Digest: sha1:"),
        F.col("sha1"),
        F.when(
            F.col("revisit"),
            F.concat(F.lit(f"{_CRLF}WARC-Profile: {SAME_PAYLOAD}{_CRLF}WARC-Refers-To: "), _record_id(F.col("first.page_id"), F.col("first.row"))),
        ).otherwise(""),
        F.lit(f"{_CRLF}Content-Type: application/http;msgtype=response{_CRLF}Content-Length: "),
        # A revisit's own block ends with the HTTP headers; its payload is the response's.
        (F.length(http) + F.when(F.col("revisit"), 0).otherwise(F.col("size"))).cast("string"),
        F.lit(_CRLF * 2),
        http,
    )
    typed.select(
        _record_id(F.col("page_id"), F.col("row")).alias("record_id"),
        "page_id",
        F.when(F.col("revisit"), "revisit").otherwise("response").alias("record_type"),
        F.when(F.col("revisit"), F.col("first.page_id")).alias("refers_to"),
        "digest",
        header.alias("header"),
    ).write.parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive, each with its full payload.

    Adds payload (bytes; for a revisit those of its response), payload_bytes,
    payload_digest (base32 SHA-1) and record (the record's own bytes). Every stored
    payload is hashed again; one that does not match its digest fails the read.
    Columns that are not selected are not moved: sizes and digests alone never shuffle
    the payloads.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    intact = F.sha2("payload", 256) == F.col("digest")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))
    payloads = payloads.select(
        "digest",
        "payload",
        F.when(intact, F.octet_length("payload").cast("long")).otherwise(damaged.cast("long")).alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
    )
    # A record without its payload must fail rather than vanish, so this is not an inner join.
    records = spark.read.parquet(f"{path}/records").join(payloads, "digest", "left")
    missing = F.raise_error(F.concat(F.lit("missing payload "), F.col("digest")))
    own = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit("").cast("binary"))
    return records.withColumn("payload_bytes", F.coalesce("payload_bytes", missing.cast("long"))).withColumn(
        "record", F.concat(F.col("header").cast("binary"), own, F.lit(_CRLF * 2).cast("binary"))
    )
