"""Test writing and reading WARC archives. The pages, URLs and corrupt files are synthetic."""

import gzip
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.datasource import CaseInsensitiveDict

from martloom.llm.queries import archived_pages
from martloom.llm.warc import PAGE_HEADERS, archive_pages, read_warc
from martloom.llm.warc_records import CorruptArchiveError, encode_record
from martloom.llm.warc_source import WarcDataSource
from martloom.operators.frames import literal_frame
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support.rows import (
    as_dicts,
    assert_same_rows,
    run_sql_definition,
    read_rows,
    values,
)

CHUNKED_HTTP_RESPONSE = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nhi\r\n1;x\r\n!\r\n0\r\n\r\n"
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nX-Note: folded\r\n over lines\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://a.invalid/\r\nContent-Type: application/http\r\n"
    + b"Content-Length: %d\r\n\r\n%b\r\n\r\n"
    % (len(CHUNKED_HTTP_RESPONSE), CHUNKED_HTTP_RESPONSE),
]


def make_warc_source(directory, **options) -> WarcDataSource:
    return WarcDataSource(CaseInsensitiveDict(path=str(directory), **options))


def read_without_spark(directory, **options) -> list[list[dict]]:
    """Return the rows of each partition by calling the data source reader directly."""
    reader = make_warc_source(directory, **options).reader(
        make_warc_source(directory).schema()
    )
    return [
        [row for batch in reader.read(partition) for row in batch.to_pylist()]
        for partition in reader.partitions()
    ]


def test_sample_pages_with_duplicates_round_trip(spark, tmp_path, corpus):
    pages = read_rows(corpus, "pages")
    pages += [page | {"page_id": -1 - n} for n, page in enumerate(pages[:3] * 40)]
    pq.write_table(pa.Table.from_pylist(pages), tmp_path / "pages.parquet")
    assert_same_rows(
        archived_pages(spark, str(tmp_path)),
        run_sql_definition(str(tmp_path), "archived_pages"),
    )


def test_edge_case_pages_round_trip_and_large_duplicates_become_revisit_records(
    spark, tmp_path
):
    duplicate_html = "<p>copied</p>"
    archive_dir = tmp_path / "an archive 100%"
    htmls = [
        *EDGE_CASE_TEXTS,
        THIRD_PARTY_RECORDS[0].decode(),
        "é" * 3_000_000,
        "tiny",
        "tiny",
        duplicate_html,
        duplicate_html,
    ]
    pages = [
        (n, "http://a.invalid/\r\nWARC-Type: forged" if n % 2 else None, html)
        for n, html in enumerate(htmls)
    ]
    pages_df = literal_frame(
        spark,
        [*pages, pages[-1], (None, "", duplicate_html)],
        "page_id bigint, url string, html string",
    )
    archive_pages(
        with_conflicting_columns(pages_df), str(archive_dir), min_revisit_bytes=5
    )
    records = as_dicts(read_warc(spark, str(archive_dir), headers=PAGE_HEADERS))
    responses = {
        row["record_id"]: row for row in records if row["record_type"] == "response"
    }
    assert all(row["intact"] for row in responses.values())
    assert {
        row["page_id"]: row["refers_to_page"] for row in records if row["refers_to"]
    } == {"14": "13", None: "13"}
    restored = {
        row["page_id"]: responses[row["refers_to"] or row["record_id"]][
            "payload"
        ].decode()
        for row in records
    }
    assert restored == {str(n): html or "" for n, _, html in pages} | {
        None: duplicate_html
    } and len(restored) == len(records)
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive_dir.iterdir()
    )
    assert (
        decompressed.count(b"WARC/1.1\r\n") == len(records)
        and decompressed.count(duplicate_html.encode()) == 1
    )


def test_empty_input_round_trips(spark, tmp_path):
    archive_pages(
        literal_frame(spark, [], "page_id bigint, url string, html string"),
        str(tmp_path / "new"),
    )
    assert read_warc(spark, str(tmp_path / "new")).isEmpty()


@pytest.fixture
def foreign(tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    )
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    (tmp_path / "notes.txt").write_text("not an archive")
    return tmp_path


def test_third_party_archives_are_read_and_partitioned(foreign):
    (single_partition,), per_file_partitions = read_without_spark(
        foreign
    ), read_without_spark(foreign, partitionBytes="1")
    assert [row["payload"] for row in single_partition] == [b"info", b"hi!"] * 3
    assert dict(single_partition[0]["headers"])["x-note"] == "folded over lines"
    assert [len(rows) for rows in per_file_partitions] == [2, 2, 2]


def test_predicate_pushdown_preserves_sql_semantics(spark, foreign):
    records_df = read_warc(spark, str(foreign)).select(
        "record_type", "target_uri", "content_length", "file"
    )
    in_memory_df = spark.createDataFrame(records_df.toArrow())
    for predicate in [
        "target_uri NOT LIKE 'ftp%' AND content_length > 4",
        "NOT target_uri <=> 'http://a.invalid/' AND file LIKE '%.gz'",
        "record_type IN ('warcinfo', 'request') AND target_uri IS NULL",
        "true",
    ]:
        assert_same_rows(records_df.filter(predicate), in_memory_df.filter(predicate))
    union_dfs = [
        df.filter("content_length = 4").union(df.filter("content_length > 4"))
        for df in (records_df, in_memory_df)
    ]
    assert_same_rows(*union_dfs)


def test_skipped_payloads_are_not_decoded(spark, tmp_path):
    video = random.Random(1).randbytes(99_999)
    corrupt_record = bytearray(
        encode_record([("WARC-Type", "resource"), ("X-Kind", "video")], video)
    )
    corrupt_record[50_000] ^= 1
    valid_record = encode_record(
        [("WARC-Type", "conversion"), ("X-Kind", "text")], b"wanted"
    )
    (tmp_path / "one.warc.gz").write_bytes(corrupt_record + valid_record)
    for predicate in ("record_type = 'conversion'", "kind <> 'video'"):
        assert values(
            read_warc(spark, str(tmp_path), predicate, {"kind": "X-Kind"}), "payload"
        ) == [(b"wanted",)]
    assert len(read_without_spark(tmp_path, payloads="false")[0]) == 2
    with pytest.raises(CorruptArchiveError, match="one.warc.gz"):
        read_without_spark(tmp_path)


@pytest.mark.parametrize(
    "whole",
    [
        THIRD_PARTY_RECORDS[1],
        gzip.compress(THIRD_PARTY_RECORDS[1]),
        encode_record([], b"block"),
        b"<html>" * 9,
    ],
)
def test_truncated_file_raises_even_if_payloads_are_skipped(tmp_path, whole):
    (tmp_path / "cut.warc").write_bytes(whole[:-12])
    with pytest.raises(CorruptArchiveError, match="cut.warc"):
        read_without_spark(tmp_path, payloads="false")


def test_only_committed_task_attempt_is_published(tmp_path):
    writer = make_warc_source(tmp_path, fileBytes="1").writer(None, overwrite=False)
    headers = pa.array(
        [[("WARC-Type", "resource")]] * 2, pa.map_(pa.string(), pa.string())
    )
    batch = pa.record_batch({"headers": headers, "block": [b"1", None]})
    lost_attempt, retry_attempt = (writer.write(iter([batch])) for _ in range(2))
    writer.commit([retry_attempt])
    assert sorted(
        row["payload"] for rows in read_without_spark(tmp_path) for row in rows
    ) == [b"", b"1"]
    writer.abort([lost_attempt, None])
    assert len(list(tmp_path.iterdir())) == 2
