"""Write web pages to WARC archives with payload deduplication, and read archives into DataFrames."""

from __future__ import annotations

import string
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.llm.tasks import prepare_session
from martloom.llm.warc_source import WarcDataSource
from martloom.operators.frames import latest_per_key, summarise
from martloom.operators.joins import skew_join
from martloom.storage import Location

# Non-standard WARC headers written by ``archive_pages``, keyed by column name.
PAGE_HEADERS = {
    "page_id": "WARC-Page-ID",
    "refers_to_page": "WARC-Refers-To-Page-ID",
    "payload_length": "WARC-Payload-Length",
}

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def register_warc(spark: SparkSession) -> None:
    """Register ``format("warc")`` and enable filter pushdown for the session's Python data sources."""
    prepare_session(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    condition: Column | str = "true",
    headers: Mapping[str, str] | None = None,
    payloads: bool = True,
) -> DataFrame:
    """Read the records under ``path`` that match ``condition``, adding a column for each entry in ``headers``.

    Predicates on header columns are pushed down and evaluated before payloads are decoded.
    Missing headers are null. A directory with no archives returns an empty DataFrame.
    """
    register_warc(spark)
    options = {f"column.{column}": header for column, header in (headers or {}).items()}
    options |= {
        "pushdown": True,
        "payloads": payloads,
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    filtered = spark.read.load(str(Location(spark, path)), "warc", **options).filter(
        condition
    )
    # A nondeterministic filter blocks further pushdown, so every query on the result pushes the same predicates.
    return filtered.filter(F.spark_partition_id() >= 0)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Append a WARC record for each ``page_id, url, html`` row to the archive directory at ``path``.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest ID becomes the ``response``, and the rest become ``revisit``
    records that reference it and have no payload. ``date`` sets the record timestamp and defaults to now.

    Null HTML is treated as empty, and a null or blank URL becomes ``about:blank``. Rows with the same ID
    and HTML produce one record, keeping the greatest URL. A page with a null ID is the response only if
    no other page shares its payload. Other columns are ignored. Empty input creates the directory but
    writes no archives.
    """
    spark = pages.sparkSession
    register_warc(spark)
    captures = pages.selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    captures = captures.selectExpr(
        "*", "sha1(payload) AS sha1", "length(payload) AS size"
    )

    # The digest is a skewed join key (a third of all pages may share one payload), so join only the IDs.
    digests = (
        captures.filter(F.col("size") >= min_revisit_bytes)
        .select("page_id", "sha1")
        .distinct()
    )
    originals = summarise(digests, ["sha1"], original="min(page_id)")
    revisits = skew_join(digests, originals, ["sha1"]).filter(
        "NOT original <=> page_id"
    )
    record_id = _record_id("page_id").alias("record_id")
    records = latest_per_key(captures.select("*", record_id), ["record_id"], ["url"])
    records = records.join(revisits.select(record_id, "original"), "record_id", "left")

    is_revisit = F.col("original").isNotNull()
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(
            f"{(date or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": F.expr("coalesce(nullif(trim(url), ''), 'about:blank')"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        PAGE_HEADERS["page_id"]: F.col("page_id"),
        PAGE_HEADERS["refers_to_page"]: F.col("original"),
        PAGE_HEADERS["payload_length"]: F.col("size"),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    header_map = F.map_from_arrays(
        F.lit(list(headers)),
        F.array(*(value.cast("string") for value in headers.values())),
    )
    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, "size").cast("binary")
    block = F.when(is_revisit, http_header).otherwise(F.concat(http_header, "payload"))
    writer = records.select(
        header_map.alias("headers"), block.alias("block")
    ).write.format("warc")
    writer.mode("append").save(str(Location(spark, path)))


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from the page ID and digest, so a revisit can reference its response without a lookup."""
    name_hash = F.md5(F.concat_ws(" ", page_id_col, "sha1"))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", r"<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to RFC 4648 base32, mapping each ten hex digits to eight base32 digits."""
    groups = (
        F.lpad(F.conv(sha1.substr(start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    letters = string.ascii_uppercase
    return F.translate(
        F.concat(*groups), string.digits + letters[:22], letters + "234567"
    )
