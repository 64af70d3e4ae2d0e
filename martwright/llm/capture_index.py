"""A two-level index from URLs to their captures.

Each index line holds a key and a JSON entry. Lines are sorted by key and compressed in blocks. Each key range is
written to one shard file, which ends with a sparse block index: the first key, last key and byte range of every
block. A lookup binary-searches the block index, range-reads a block, and then binary-searches that block.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.batches import map_rows
from martwright.llm.members import (
    GzipMemberReader,
    GzipMemberWriter,
    partition_for_sequential_reads,
)
from martwright.sources.files import HadoopFolder

# The key range of a shard or block, and the location of the gzip member holding its block index or its lines.
_KEY_RANGE_SCHEMA = "first string, last string, file string, offset long, length long"
_URL_PATTERN = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)(:\d+)?([^?#]*)(?:\?([^#]*))?"


def url_key(url: Column) -> Column:
    """Normalize a URL to a SURT-style key such as ``com,example,blog)/path?a=1&b=2``.

    The host is lowercased and reversed so that URLs from one site sort together. The scheme, user info, leading
    "www.", ports 80 and 443 and the fragment are dropped, and query parameters are sorted. A null URL is treated as
    empty.
    """
    escaped_url = F.regexp_replace(
        F.trim(F.coalesce(url, F.lit(""))), r"[\x00-\x20\x7f]", "%20"
    )
    host, port, path, query = (
        F.regexp_extract(escaped_url, _URL_PATTERN, group) for group in range(1, 5)
    )
    labels = F.split(F.regexp_replace(F.lower(host), r"^www\.|\.$", ""), r"\.")
    return F.concat(
        F.array_join(F.reverse(labels), ","),
        F.regexp_replace(port, "^:(80|443)$", ""),
        F.lit(")"),
        F.regexp_replace(path, "^$", "/"),
        F.regexp_replace(
            F.array_join(F.sort_array(F.split(query, "&")), "&"), "^(?=.)", "?"
        ),
    )


def write_index(entries: DataFrame, folder: str, lines_per_block: int) -> None:
    """Write an index of ``key`` and JSON ``entry`` rows.

    Keys must not contain tabs or line breaks, and ``folder`` must not already contain an index.
    """
    uri = HadoopFolder(entries.sparkSession, folder).uri()

    def write_shard(rows: Iterator[tuple]) -> Iterator[tuple]:
        block_index = []
        with GzipMemberWriter(uri, ".cdx.gz") as writer:
            while block := list(islice(rows, lines_per_block)):
                block_index.append(
                    (
                        block[0][0],
                        block[-1][0],
                        *writer.append("\n".join(map("\t".join, block)).encode()),
                    )
                )
            if block_index:
                yield block_index[0][0], block_index[-1][1], *writer.append(
                    json.dumps(block_index).encode()
                )

    sorted_entries = (
        entries.select("key", "entry")
        .repartitionByRange("key")
        .sortWithinPartitions("key")
    )
    map_rows(sorted_entries, write_shard, _KEY_RANGE_SCHEMA).write.parquet(
        f"{folder}/shards"
    )


def search_index(prefixes: DataFrame, folder: str) -> DataFrame:
    """Return the ``key`` and ``entry`` of every index line matching each distinct, non-null ``prefix``.

    Prefixes are sorted so that each task loads few block indexes, then repartitioned by block so that each block is
    read once and a prefix with many matches is spread across tasks.
    """
    uri = HadoopFolder(prefixes.sparkSession, folder).uri()
    # Safe to collect: there is only one row per task that wrote the index.
    shards = sorted(
        map(
            tuple,
            prefixes.sparkSession.read.schema(_KEY_RANGE_SCHEMA)
            .parquet(f"{folder}/shards")
            .collect(),
        )
    )

    def find_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        with GzipMemberReader(uri) as reader:
            load_block_index = lru_cache(maxsize=2)(
                lambda shard: json.loads(reader.read(*shard[2:]))
            )
            for (prefix,), _ in groupby(rows):
                for shard in _find_overlapping_ranges(shards, prefix):
                    yield from (
                        (*block[2:], prefix)
                        for block in _find_overlapping_ranges(
                            load_block_index(shard), prefix
                        )
                    )

    def search_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        with GzipMemberReader(uri) as reader:
            for block, requests in groupby(rows, itemgetter(0, 1, 2)):
                fields = (
                    line.split("\t")
                    for line in reader.read(*block).decode().split("\n")
                )
                lines = [(key, key, entry) for key, entry in fields]
                for *_, prefix in requests:
                    yield from (
                        (prefix, key, entry)
                        for key, _, entry in _find_overlapping_ranges(lines, prefix)
                    )

    sorted_prefixes = (
        prefixes.select("prefix")
        .dropna()
        .repartitionByRange("prefix")
        .sortWithinPartitions("prefix")
    )
    blocks = map_rows(
        sorted_prefixes,
        find_blocks,
        "file string, offset long, length long, prefix string",
    )
    partitioned_blocks = partition_for_sequential_reads(blocks, together_bytes=1)
    return map_rows(
        partitioned_blocks, search_blocks, "prefix string, key string, entry string"
    )


def _find_overlapping_ranges(
    ranges: Sequence[Sequence], prefix: str
) -> Sequence[Sequence]:
    """Binary-search sorted ``(first_key, last_key, ...)`` ranges for those that may contain a key with the prefix."""
    start = bisect_left(ranges, prefix, key=itemgetter(1))
    return ranges[
        start : bisect_right(
            ranges, prefix, start, key=lambda key_range: key_range[0][: len(prefix)]
        )
    ]
