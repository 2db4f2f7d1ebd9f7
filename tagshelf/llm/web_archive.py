"""Archive crawled pages as WARC files with large payloads deduplicated, and index the resulting archives."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagshelf.llm.corpus import checkpoint_and_clean_shuffle, null_to_empty
from tagshelf.llm.warc_source import read_warc, write_warc
from tagshelf.operators.joins import join_lookup

# Standard WARC profile URI for a revisit record with an identical payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(
    pages_df: DataFrame,
    output_dir: str,
    captured: datetime,
    min_revisit_bytes: int = 1000,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, with the UTF-8 encoded HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated by SHA-256: the page with the largest ID is written as
    a response, and its duplicates as revisits that refer to it. All other pages are written as responses.

    Null HTML is treated as empty, null IDs sort lowest, and the header for a null ID or URL is omitted. Rows tied for
    the largest ID are all responses, duplicate rows produce duplicate records, and other columns are ignored.
    """
    payloads_df = pages_df.select(
        "page_id", F.make_valid_utf8("url"), null_to_empty("html").cast("binary")
    )
    payloads_df = payloads_df.toDF("page_id", "url", "body").withColumn(
        "content", F.expr("unhex(sha2(body, 256))")
    )
    large_payloads_by_hash = payloads_df.filter(
        F.octet_length("body") >= min_revisit_bytes
    ).groupBy("content")
    originals_df = large_payloads_by_hash.agg(
        F.expr("max(struct(page_id, url)) AS original"), F.count("*").alias("pages")
    )
    originals_df = checkpoint_and_clean_shuffle(
        originals_df.filter("pages > 1").drop("pages")
    )

    is_revisit = F.expr("original IS NOT NULL AND NOT page_id <=> original.page_id")
    records_df = join_lookup(payloads_df, originals_df, ["content"], "left").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _derive_record_id(F.struct("page_id", "url"), captured).alias("record_id"),
        F.lit(f"{captured.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("sha1:"), F.sha1("body")).alias("payload_digest"),
        F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE).alias("profile"),
        F.when(is_revisit, _derive_record_id(F.col("original"), captured)).alias(
            "refers_to"
        ),
        "page_id",
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.concat(F.lit(_HTTP_HEADER_PREFIX), F.octet_length("body")).alias(
            "http_headers"
        ),
        F.when(~is_revisit, F.col("body")).alias("payload"),
    )
    write_warc(records_df, output_dir)


def index_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build an index with one row per record written by ``archive_pages``, using only the archive files.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1), ``record_type``, ``refers_to`` (the original
    page ID for a revisit) and ``url``. Sizes and digests are computed from the stored payloads. A revisit inherits them
    from its response, or gets nulls if that response is missing from the archive.
    """
    base_schema = "record_type string, page_id long, target_uri string"
    responses_df = read_warc(
        spark,
        archive_dir,
        f"{base_schema}, record_id string, payload binary",
        "record_type = 'response'",
    )
    payload_stats = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    responses_df = checkpoint_and_clean_shuffle(
        responses_df.withColumns(payload_stats).drop("payload")
    )
    revisits_df = read_warc(
        spark,
        archive_dir,
        f"{base_schema}, refers_to string",
        "record_type = 'revisit'",
    )
    revisits_df = checkpoint_and_clean_shuffle(
        revisits_df.withColumnRenamed("refers_to", "record_id")
    )

    originals_df = responses_df.select(
        "record_id", F.col("page_id").alias("refers_to"), *payload_stats
    ).distinct()
    originals_df = checkpoint_and_clean_shuffle(
        originals_df.join(revisits_df.select("record_id").distinct(), "record_id")
    )
    records_df = responses_df.unionByName(
        join_lookup(revisits_df, originals_df, ["record_id"], "left"),
        allowMissingColumns=True,
    )
    return records_df.select(
        "page_id",
        *payload_stats,
        "record_type",
        "refers_to",
        F.col("target_uri").alias("url"),
    )


def _derive_record_id(page_struct: Column, captured: datetime) -> Column:
    """Derive a deterministic UUID from the page, content hash and capture time, so task retries write the same IDs."""
    digest = F.md5(
        F.concat_ws(
            " ", F.to_json(page_struct), F.hex("content"), F.lit(captured.isoformat())
        )
    )
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
