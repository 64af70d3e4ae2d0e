"""Write web pages to WARC archives and read them back through a capture index.

An archive folder contains ``records/*.warc.gz`` with one gzip member per WARC 1.1 record, ``captures`` as a Parquet
manifest of these records, and ``index``. Only files listed in ``captures`` belong to the archive; any others are
orphans from failed task attempts.
"""

import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from functools import lru_cache
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.batches import map_rows
from martwright.llm.capture_index import search_index, url_key, write_index
from martwright.llm.members import (
    GzipMemberReader,
    GzipMemberWriter,
    partition_for_sequential_reads,
)
from martwright.llm.steps import checkpoint_step
from martwright.sources.files import HadoopFolder

# Standard WARC profile URI for a revisit record whose payload is stored in another record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_MEMBER_SCHEMA = "struct<file: string, offset: long, length: long>"
_CAPTURE_SCHEMA = "page_id long, url string, refers_to long, shared_digest string, file string, offset long, length long"
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    block_lines: int = 1000,
    file_bytes: int = 1 << 30,
) -> None:
    """Write and index one record per row of ``pages`` (``page_id``, ``url``, ``html``) in a new shared folder.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the
    page with the largest id is a response, and the others are revisits that refer to it. All other records are
    responses.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and characters not allowed in a header are
    percent-encoded. Duplicate rows are each written, a row without an id is always a response, extra columns are
    ignored, and empty input produces an empty archive.
    """
    records_uri = HadoopFolder(pages.sparkSession, f"{archive_dir}/records").uri()
    warc_date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_records(rows: Iterator[tuple]) -> Iterator[tuple]:
        with GzipMemberWriter(records_uri, ".warc.gz", file_bytes) as writer:
            for page_id, url, payload, original_id, original_url, shared_digest in rows:
                record = format_record(
                    page_id, url, warc_date, payload, original_id, original_url
                )
                yield page_id, url, original_id, shared_digest, *writer.append(record)

    manifest = map_rows(
        _with_revisit_targets(pages, min_revisit_bytes), write_records, _CAPTURE_SCHEMA
    )
    manifest.hint("rebalance").write.parquet(f"{archive_dir}/captures")

    captures = pages.sparkSession.read.schema(_CAPTURE_SCHEMA).parquet(
        f"{archive_dir}/captures"
    )
    member = F.struct("file", "offset", "length")
    revisit_targets = captures.filter("shared_digest IS NOT NULL AND refers_to IS NULL")
    originals = checkpoint_step(
        revisit_targets.groupBy("shared_digest").agg(F.min(member).alias("response"))
    )
    original = F.when(F.isnotnull("refers_to"), F.col("response")).alias("original")
    entries = captures.join(originals, "shared_digest", "left").select(
        capture_key(F.col("url"), F.col("page_id")).alias("key"),
        F.to_json(F.struct(member.alias("record"), original)).alias("entry"),
    )
    write_index(entries, f"{archive_dir}/index", block_lines)


def capture_key(url: Column, page_id: Column | None = None) -> Column:
    """Return the index key of one capture or, without ``page_id``, the key prefix of all captures of the URL."""
    id_parts = (
        [] if page_id is None else [F.coalesce(page_id.cast("string"), F.lit("-"))]
    )
    return F.concat_ws(" ", url_key(F.make_valid_utf8(url)), *id_parts, F.lit(""))


def read_captures(prefixes: DataFrame, archive_dir: str) -> DataFrame:
    """Read the records whose key starts with a ``prefix``, once per distinct matching prefix.

    A prefix is a full or partial ``capture_key``, such as ``com,example)`` for a host. The columns are ``page_id``,
    ``url``, ``record_type``, ``refers_to`` and the full ``payload``, which for a revisit is read from its response.
    Only the byte ranges of these records are read. A payload that doesn't match its recorded digest raises an error.
    """
    records_uri = HadoopFolder(prefixes.sparkSession, f"{archive_dir}/records").uri()

    def read_records(rows: Iterator[tuple]) -> Iterator[tuple]:
        with GzipMemberReader(records_uri) as record_reader, GzipMemberReader(
            records_uri
        ) as original_reader:
            read_original = lru_cache(maxsize=1)(
                lambda *member: parse_record(original_reader.read(*member))
            )
            for *member, original in rows:
                headers, payload = parse_record(record_reader.read(*member))
                original_headers, payload = (
                    read_original(*original.values()) if original else ({}, payload)
                )
                if headers["WARC-Payload-Digest"] != _payload_digest(payload):
                    raise ValueError(
                        f"Record {headers['WARC-Record-ID']} doesn't match its payload digest"
                    )
                yield _parse_page_id(headers), headers["WARC-Target-URI"], headers[
                    "WARC-Type"
                ], _parse_page_id(original_headers), payload

    entry = F.from_json(
        "entry", f"record {_MEMBER_SCHEMA}, original {_MEMBER_SCHEMA}"
    ).alias("entry")
    locations = (
        search_index(prefixes, f"{archive_dir}/index")
        .select(entry)
        .select("entry.record.*", "entry.original")
    )
    return map_rows(
        partition_for_sequential_reads(locations), read_records, _RECORD_SCHEMA
    )


def format_record(
    page_id: int | None,
    url: str | None,
    warc_date: str,
    payload: bytes,
    original_id: int | None,
    original_url: str | None,
) -> bytes:
    """Serialize a response record, or a revisit record if ``original_id`` identifies a page with the same payload."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, url, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": _payload_digest(payload),
        "WARC-Page-ID": page_id,
    }
    if original_id is None:
        block += payload
    else:
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original_id, original_url, warc_date),
            "WARC-Refers-To-Target-URI": _target_uri(original_url),
            "WARC-Refers-To-Date": warc_date,
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC headers and the payload that follows its HTTP headers."""
    header_bytes, _, body = record.partition(b"\r\n\r\n")
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    return headers, body[: int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's id, URL and payload, plus the id and URL of a revisit's response and their shared digest."""
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    candidates = payloads.filter(
        F.isnotnull("page_id") & (F.length("payload") >= min_revisit_bytes)
    )
    min_max_aggs = F.min("page_id").alias("first"), F.max(
        F.struct("page_id", "url")
    ).alias("last")
    duplicates = checkpoint_step(
        candidates.groupBy("digest").agg(*min_max_aggs).filter("first < last.page_id")
    )
    original = F.when(F.col("page_id") < F.col("last.page_id"), F.col("last"))
    return payloads.join(duplicates, "digest", "left").select(
        "page_id",
        "url",
        "payload",
        original["page_id"].alias("original_id"),
        original["url"].alias("original_url"),
        F.when(F.col("page_id") <= F.col("last.page_id"), F.col("digest")).alias(
            "shared_digest"
        ),
    )


def _payload_digest(payload: bytes) -> str:
    return f"sha1:{hashlib.sha1(payload, usedforsecurity=False).hexdigest()}"


def _record_id(page_id: int | None, url: str | None, warc_date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {warc_date}').urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _parse_page_id(headers: Mapping[str, str]) -> int | None:
    return int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None
