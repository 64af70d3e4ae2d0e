"""All pages and URLs used here are synthetic."""

import gzip
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from martwright.llm.capture_index import url_key
from martwright.llm.queries import archived_pages
from martwright.llm.statements import ARCHIVED_PAGES_SQL
from martwright.llm.warc import capture_key, parse_record, read_captures, write_archive
from tests.llm.support import assert_matches_duckdb, table, with_clashing_columns
from tests.support import collect_sorted

SCHEMA = "page_id long, url string, html string"
NOON = datetime(2025, 1, 2, 12, tzinfo=timezone.utc)
LARGE_HTML = "é" * 500
HOSTS = ("example.com", "blog.example.com", "example.org")
PAGES = [
    (
        n,
        f"https://{HOSTS[n % 3]}/{n % 20}",
        LARGE_HTML if n % 10 == 0 else f"<p>{n}</p>",
    )
    for n in range(120)
]


@pytest.fixture
def archive(spark, tmp_path, like_a_cluster):
    archive_dir = tmp_path / "web archive"
    write_archive(
        table(spark, SCHEMA, PAGES),
        str(archive_dir),
        NOON,
        block_lines=7,
        file_bytes=4000,
    )
    return archive_dir


def read_captures_by_prefix(spark, archive_dir, *prefixes):
    return read_captures(
        table(spark, "prefix string", [(prefix,) for prefix in prefixes]),
        str(archive_dir),
    )


def test_url_key_reverses_host_and_canonicalizes_url(spark):
    expected_keys = {
        "https://user@WWW.Example.com:443/A b?z=1&a=2#top": "com,example)/A%20b?a=2&z=1",
        "http://m.example.com.:8080": "com,example,m:8080)/",
        "example.com/?": "com,example)/",
        "http://[::1]/x": "[::1])/x",
        None: ")/",
    }
    urls_df = table(spark, "url string", [(url,) for url in expected_keys])
    assert dict(urls_df.select("url", url_key(F.col("url"))).collect()) == expected_keys


def test_prefix_lookups_across_blocks_and_shards_match_full_scan(spark, archive):
    def lookup_page_ids(*prefixes):
        return [
            page_id
            for (page_id,) in collect_sorted(
                read_captures_by_prefix(spark, archive, *prefixes), "page_id"
            )
        ]

    assert lookup_page_ids("") == list(range(120))
    assert lookup_page_ids("com,example") == [n for n in range(120) if n % 3 < 2]
    assert lookup_page_ids(
        "com,example)", "com,example)", None, "aaa", "net,", "zzz"
    ) == list(range(0, 120, 3))
    assert lookup_page_ids("org,example)/2 ", "com,example,blog)/1 61 ") == [2, 61, 62]


def test_writes_standard_warc_with_revisits_referencing_their_response(archive):
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in (archive / "records").iterdir()
    )
    parsed = map(parse_record, content.split(b"WARC/1.1")[1:])
    records = {
        int(headers["WARC-Page-ID"]): (headers, body) for headers, body in parsed
    }
    (revisit, revisit_payload), (response, response_payload) = records[0], records[110]
    assert (len(records), revisit_payload, response_payload.decode()) == (
        120,
        b"",
        LARGE_HTML,
    )
    assert (revisit["WARC-Type"], revisit["WARC-Date"]) == (
        "revisit",
        "2025-01-02T12:00:00Z",
    )
    assert revisit["WARC-Refers-To"] == response["WARC-Record-ID"]
    assert revisit["WARC-Payload-Digest"] == response["WARC-Payload-Digest"]


def test_lookup_reads_only_required_byte_ranges_and_detects_corruption(spark, archive):
    # Deliberately corrupt every record except one revisit and its response.
    for capture in (
        spark.read.parquet(f"{archive}/captures")
        .filter("page_id NOT IN (20, 110)")
        .collect()
    ):
        with open(archive / "records" / capture.file, "r+b") as file:
            file.seek(capture.offset)
            file.write(bytes(capture.length))
    (archive / "records" / "left-by-a-failed-task.warc.gz").write_bytes(
        b"half a record"
    )
    intact_df = read_captures_by_prefix(spark, archive, "org,example)/0 20 ")
    assert collect_sorted(intact_df, "page_id record_type refers_to payload") == [
        (20, "revisit", 110, LARGE_HTML.encode())
    ]
    with pytest.raises(PythonException):
        read_captures_by_prefix(spark, archive, "org,example)/2 ").collect()


def test_edge_case_rows_round_trip(spark, tmp_path):
    forged_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    huge_html = "<p>long</p>" * 1_000_000
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://é.example/a\tb\r\nWARC-Type: x", forged_record),
        (4, "u", huge_html),
    ]
    rows += [
        (6, "v", "same id"),
        *[(5, "u", LARGE_HTML), (6, "u", LARGE_HTML)] * 2,
        (None, "u", LARGE_HTML),
    ]
    pages_df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    write_archive(pages_df, str(tmp_path), NOON)
    records_df = read_captures(
        pages_df.select(capture_key(F.col("url"), F.col("page_id")).alias("prefix")),
        str(tmp_path),
    )
    assert collect_sorted(records_df, "page_id url record_type refers_to payload") == [
        (None, "u", "response", None, LARGE_HTML.encode()),
        (1, "about:blank", "response", None, b""),
        (2, "about:blank", "response", None, b""),
        (
            3,
            "http://%C3%A9.example/a%09b%0D%0AWARC-Type:%20x",
            "response",
            None,
            forged_record.encode(),
        ),
        (4, "u", "response", None, huge_html.encode()),
        *[(5, "u", "revisit", 6, LARGE_HTML.encode())] * 2,
        *[(6, "u", "response", None, LARGE_HTML.encode())] * 2,
        (6, "v", "response", None, b"same id"),
    ]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archive(table(spark, SCHEMA, []), str(tmp_path), NOON)
    assert read_captures_by_prefix(spark, tmp_path, "").collect() == []


def test_archived_pages_matches_reference_sql(spark, tmp_path):
    below_size_threshold = [
        (200, "u", "x" * 999),
        (201, "u", "x" * 999),
        (202, None, None),
        (203, None, None),
    ]
    pq.write_table(
        pa.table(list(zip(*PAGES, *below_size_threshold)), ["page_id", "url", "html"]),
        tmp_path / "pages.parquet",
    )
    assert_matches_duckdb(
        archived_pages(spark, str(tmp_path)), str(tmp_path), "pages", ARCHIVED_PAGES_SQL
    )
