"""Tests for WARC reading and writing. All pages, URLs and corrupt files are synthetic."""

import gzip
import hashlib
import io
import random
import re
from datetime import datetime, timezone

import pyarrow as pa
import pytest
from pyspark.sql.types import StringType, StructType

from tagshelf.llm.queries import archived_pages
from tagshelf.llm.warc_format import CorruptArchiveError, encode_record, read_records
from tagshelf.llm.warc_source import WarcReader, WarcWriter, read_warc, write_warc
from tagshelf.llm.web_archive import archive_pages, index_archive
from tests.llm.support import assert_matches_sql
from tests.support import in_order, collect_sorted_rows, session_settings

CAPTURE_TIME = datetime(2020, 1, 2, tzinfo=timezone.utc)
BLOCKS = [
    b"",
    b"short",
    b"\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n",
    random.Random(1).randbytes(200_000),
    b"end",
]
RECORDS = [
    ({"WARC-Type": "resource", "Number": str(number)}, block)
    for number, block in enumerate(BLOCKS)
]
UNCOMPRESSED_RECORDS = [encode_record(*record, None) for record in RECORDS]
FILES = {
    "plain": b"".join(UNCOMPRESSED_RECORDS),
    "members with lengths": b"".join(encode_record(*record, 6) for record in RECORDS),
    "members without lengths": b"".join(map(gzip.compress, UNCOMPRESSED_RECORDS)),
    "one member": gzip.compress(b"".join(UNCOMPRESSED_RECORDS)),
}


def make_pages_df(spark, rows):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return pages_df.selectExpr(
        "*",
        "1 AS body",
        "2 AS content",
        "3 AS original",
        "4 AS payload",
        "5 AS record_type",
    )


@pytest.mark.parametrize("layout", FILES)
@pytest.mark.parametrize("wanted", [(0, 1, 2, 3, 4), (0, 2, 4), (3,), ()])
def test_blocks_can_be_read_or_skipped(layout, wanted):
    records = enumerate(read_records(io.BytesIO(FILES[layout])))
    actual = [
        (record.headers["number"], number in wanted and record.read_block())
        for number, record in records
    ]
    assert actual == [
        (str(number), number in wanted and block) for number, block in enumerate(BLOCKS)
    ]


def test_compressed_files_are_valid_gzip():
    assert gzip.decompress(FILES["members with lengths"]) == FILES["plain"]


def test_skipped_block_is_not_decompressed():
    content = bytearray(FILES["members with lengths"])
    content[50_000:150_000] = bytes(100_000)
    records = read_records(io.BytesIO(content))
    assert [
        record.read_block() for record in records if record.headers["number"] == "4"
    ] == [b"end"]


@pytest.mark.parametrize("layout", FILES)
def test_truncated_file_raises_error(layout):
    with pytest.raises(CorruptArchiveError):
        list(read_records(io.BytesIO(FILES[layout][:100_000])))


def test_parses_folded_repeated_and_mixed_case_headers():
    content = b"WARC/1.0\nwarc-TYPE:  metadata \nNote: a\n\tb\nNote: c\ncontent-length: 0\n\n\n\n"
    (record,) = read_records(io.BytesIO(content))
    assert record.headers == {
        "warc-type": "metadata",
        "note": "a b, c",
        "content-length": "0",
    }


def test_partitions_include_only_committed_files_and_group_small_files(tmp_path):
    writer = WarcWriter(tmp_path.as_uri(), file_bytes=1, compression_level=None)
    batch = pa.record_batch(
        {
            "record_type": ["resource"] * 5,
            "payload": [bytes(5 << 20), b"a", b"b", b"c", b"d"],
        }
    )
    uncommitted_attempt = writer.write(iter([batch]))
    retry_attempt = writer.write(iter([batch]))
    reader = WarcReader(
        tmp_path.as_uri(),
        StructType().add("record_type", StringType()),
        partition_bytes=2 << 20,
    )
    assert len(uncommitted_attempt.paths) == 5 and [
        partition.value for partition in reader.partitions()
    ] == [[]]
    writer.commit([retry_attempt])
    assert [len(partition.value) for partition in reader.partitions()] == [1, 2, 2]


def write_splittable_file(output_dir, compression_level):
    """Write a WARC file of 40 records, including large payloads and payloads that are themselves WARC data."""
    payloads = [
        *BLOCKS,
        FILES["plain"][:2000],
        FILES["members with lengths"][:2000],
        bytes(300),
    ] * 5
    writer = WarcWriter(output_dir.as_uri(), 10**9, compression_level, offset_bytes=500)
    writer.commit(
        [
            writer.write(
                iter([pa.record_batch({"number": range(40), "payload": payloads})])
            )
        ]
    )
    (archive_path,) = (
        path for path in output_dir.iterdir() if path.suffix != ".offsets"
    )
    return archive_path, list(enumerate(payloads))


def read_by_partition(path, partition_bytes):
    reader = WarcReader(
        path.as_uri(),
        StructType().add("number", "long").add("payload", "binary"),
        partition_bytes,
    )
    partition_batches = (reader.read(partition) for partition in reader.partitions())
    return [
        [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
        for batches in partition_batches
    ]


@pytest.mark.parametrize("compression_level", [None, 6])
@pytest.mark.parametrize("partition_bytes", [3_001, 150_000, 600_000])
def test_file_splits_contain_each_record_exactly_once(
    tmp_path, compression_level, partition_bytes
):
    archive_path, records = write_splittable_file(tmp_path, compression_level)
    for path in (tmp_path, archive_path):
        partitions = read_by_partition(path, partition_bytes)
        assert sorted(row for partition in partitions for row in partition) == records
        assert max(map(len, partitions)) < len(records)


def test_large_file_without_offsets_is_not_split(tmp_path):
    (tmp_path / "foreign.warc.gz").write_bytes(FILES["one member"])
    assert read_by_partition(tmp_path, 1000) == [list(enumerate(BLOCKS))]


def test_mismatched_offsets_file_raises_error(tmp_path):
    archive_path, _ = write_splittable_file(tmp_path, None)
    archive_path.write_bytes(FILES["plain"])
    with pytest.raises(CorruptArchiveError, match="was written with"):
        read_by_partition(tmp_path, 50_000)


def test_single_file_is_read_by_multiple_tasks(spark, tmp_path):
    _, records = write_splittable_file(tmp_path, 6)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300k"}):
        result_df = read_warc(
            spark, str(tmp_path), "number long, payload binary", "number >= 2"
        )
        rows = collect_sorted_rows(result_df.selectExpr("*", "spark_partition_id()"))
    assert [row[:2] for row in rows] == records[2:] and len(
        {row[2] for row in rows}
    ) == 4


def test_filter_pushdown_matches_spark_filtering(spark, tmp_path, capsys):
    archive_dir = str(tmp_path / "with space")
    records_df = spark.range(24).selectExpr(
        "elt(int(id % 3 + 1), 'response', 'request', 'metadata') AS record_type",
        "string(id) AS record_id",
        "'2020-01-02T00:00:00Z' AS date",
        "if(id % 4 = 0, NULL, concat('http://h', id % 2, '.example/', id)) AS target_uri",
        "if(id % 5 = 0, NULL, id) AS crawl_depth",
        "binary(repeat('x', int(id))) AS payload",
    )
    write_warc(records_df, archive_dir)
    for condition in (
        "record_type IN ('response', 'metadata') AND crawl_depth >= 9 AND crawl_depth < 22",
        "target_uri LIKE 'http://h1%' AND target_uri NOT LIKE '%3' AND record_type != 'request'",
        "NOT crawl_depth <=> 4 AND target_uri IS NULL",
    ):
        result_df = read_warc(spark, archive_dir, records_df.schema, condition)
        assert (
            collect_sorted_rows(result_df)
            == collect_sorted_rows(records_df.filter(condition))
            != []
        )
        result_df.explain()
        assert re.findall(r"Filter (.*)", capsys.readouterr().out) == [
            "(SPARK_PARTITION_ID() >= 0)"
        ]
    payload_filtered_df = read_warc(
        spark, archive_dir, where="payload = binary('xx') AND content_length > 1"
    )
    assert collect_sorted_rows(
        payload_filtered_df.selectExpr(
            "record_id", "headers['crawl-depth']", "http_headers"
        )
    ) == [("2", "2", None)]


def test_filter_does_not_leak_into_source_dataframe(spark, tmp_path):
    (tmp_path / "one.warc").write_bytes(FILES["plain"])
    records_df = read_warc(spark, str(tmp_path), "number long")
    assert collect_sorted_rows(
        records_df.filter("number = 1").union(records_df.filter("number = 2"))
    ) == [(1,), (2,)]
    assert records_df.count() == len(BLOCKS)


def test_pages_round_trip_with_large_duplicates_as_revisits(
    spark, tmp_path, either_join
):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = "<p>\r\n\r\n</p>" * 500_000
    rows = [
        (1, "http://a", large_html),
        (3, None, large_html),
        (3, None, large_html),
        (None, "http://b", large_html),
        (2, "", large_html),
    ]
    rows += [
        (4, "http://c", small_html),
        (5, "http://c", small_html),
        (6, "http://d\r\nWARC-Type: x", None),
        (7, "é", ""),
    ]
    rows += [
        (-8, "http://e", huge_html),
        (-9, "http://e", huge_html),
        (-9, "http://e", large_html + "!"),
        (None, None, None),
    ]
    rows += [(10, "http://f/" + "long" * 500_000, small_html)]
    archive_pages(make_pages_df(spark, rows), str(tmp_path), CAPTURE_TIME)

    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        original_id = {large_html: 3, huge_html: -8}.get(html, page_id)
        type_and_original = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        url = url and url.replace("\r\n", "%0D%0A")
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_original,
                url,
            )
        )
    assert collect_sorted_rows(index_archive(spark, str(tmp_path))) == in_order(
        expected
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(make_pages_df(spark, []), str(tmp_path / "new"), CAPTURE_TIME)
    assert index_archive(spark, str(tmp_path / "new")).isEmpty()


def test_query_matches_reference_sql(spark, sample_data):
    assert_matches_sql(spark, archived_pages, sample_data / "sf0.01")


def test_integer_overflow_is_read_as_null(spark, tmp_path):
    # Synthetic records with extreme values that a real crawler would not write.
    numbers = [-(2**31), 2**31, 2**63 - 1, 2**63, "9" * 5000]
    format_record = "WARC/1.1\r\nPlace: {0}\r\nNarrow: {1}\r\nWide: {1}\r\nContent-Length: 0\r\n\r\n\r\n\r\n".format
    (tmp_path / "numbers.warc").write_bytes(
        "".join(format_record(*pair) for pair in enumerate(numbers)).encode()
    )
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path), "place int, narrow int, wide long")
    ) == [
        (0, -(2**31), -(2**31)),
        (1, None, 2**31),
        (2, None, 2**63 - 1),
        (3, None, None),
        (4, None, None),
    ]
