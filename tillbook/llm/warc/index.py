"""The capture index: lines sorted by reversed-host key and stored in compressed blocks with a sparse block index.

The sorted lines are range-partitioned into parts. Each part has a file of blocks and a block index holding the first
and last key of every block. A lookup binary-searches the block index, reads only the blocks that may contain the key,
and then binary-searches those blocks.
"""

import gzip
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched, chain, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.basics import null_to_empty, present
from tillbook.llm.files import new_file, open_file, prepare_task_dir
from tillbook.llm.tasks import map_partitions
from tillbook.llm.warc.records import compress
from tillbook.sources.folders import Folder

_RECORD_LOCATION_TYPE = "struct<file: string, offset: long, length: long>"
_CAPTURE_SCHEMA = f"page_id long, url string, record {_RECORD_LOCATION_TYPE}, original {_RECORD_LOCATION_TYPE}"
_PARTS_SCHEMA = "first_key binary, last_key binary, name string"
# Capture groups: host, port, path, query.
_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(?::(\d+))?([^?#]*)(?:\?([^#]*))?"


def url_key(url: Column | str) -> Column:
    """Build a sort key that groups pages by site: 'http://www.Blog.Example.com/a?y&x' becomes 'com,example,blog)/a?x&y'.

    Case, scheme, user info, a leading 'www', default ports, the fragment and query parameter order are ignored.
    """
    normalised_url = F.regexp_replace(F.lower(F.trim(url)), r"[\x00-\x20]", "%20")
    host, port, path, query = (
        F.regexp_extract(normalised_url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        null_to_empty(F.when(~port.isin("", "80", "443"), F.concat(F.lit(":"), port))),
        F.lit(")"),
        F.ifnull(present(path), F.lit("/")),
        null_to_empty(
            F.concat(
                F.lit("?"),
                F.array_join(F.sort_array(F.split(present(query), "&")), "&"),
            )
        ),
    )


def _write_part(
    folder: str, block_lines: int, lines: Iterator[tuple[bytes, bytes]]
) -> Iterator[tuple]:
    blocks = batched(lines, block_lines)
    if first_block := next(blocks, None):
        name = f"part-{uuid.uuid4().hex}"
        with new_file(folder, f"{name}.cdxj.gz") as data_file, new_file(
            folder, f"{name}.idx"
        ) as index_file:
            for block in chain([first_block], blocks):
                gzip_member = compress(b"".join(b"%s %s\n" % line for line in block))
                index_file.write(
                    b"%s %s %d %d\n"
                    % (block[0][0], block[-1][0], data_file.tell(), len(gzip_member))
                )
                data_file.write(gzip_member)
        yield first_block[0][0], block[-1][0], name


def write_index(
    captures_df: DataFrame, archive_dir: str, timestamp: str, block_lines: int
) -> None:
    """Index captures by ``url``. Captures with the same key may span multiple blocks and parts."""
    details = F.concat(
        F.lit(f"{timestamp} "),
        F.to_json(F.struct("page_id", "url", "record", "original")),
    )
    lines_df = captures_df.select(
        url_key("url").cast("binary").alias("key"),
        "page_id",
        details.cast("binary").alias("rest"),
    )
    sorted_df = (
        lines_df.repartitionByRange("key", "page_id")
        .sortWithinPartitions("key", "page_id")
        .drop("page_id")
    )
    write = partial(
        _write_part,
        prepare_task_dir(captures_df.sparkSession, f"{archive_dir}/index"),
        block_lines,
    )
    map_partitions(sorted_df, write, _PARTS_SCHEMA).write.parquet(
        f"{archive_dir}/index_parts"
    )


def _find_covering_ranges(ranges: Sequence[Sequence], key: bytes) -> Sequence[Sequence]:
    """Binary-search sorted (first_key, last_key, ...) entries for those whose range contains ``key``."""
    return ranges[
        bisect_left(ranges, key, key=itemgetter(1)) : bisect_right(
            ranges, key, key=itemgetter(0)
        )
    ]


def _find_blocks(
    folder: str, parts: list[tuple], keys: Iterator[tuple]
) -> Iterator[tuple]:
    @lru_cache(maxsize=1)
    def read_block_index(name: str) -> list[list[bytes]]:
        with open_file(folder, f"{name}.idx") as file:
            return [line.split() for line in file.read().splitlines()]

    for (key,) in keys:
        for *_, name in _find_covering_ranges(parts, key):
            yield from (
                (name, int(offset), int(length), key)
                for *_, offset, length in _find_covering_ranges(
                    read_block_index(name), key
                )
            )


def _search_blocks(folder: str, requests: Iterator[tuple]) -> Iterator[tuple]:
    for (name, offset, length), block_requests in groupby(
        requests, itemgetter(0, 1, 2)
    ):
        with open_file(folder, f"{name}.cdxj.gz") as file:
            lines = [
                line.split(b" ", 2)
                for line in gzip.decompress(file.read_at(length, offset)).splitlines()
            ]
        keys = [line[0] for line in lines]
        for *_, key in block_requests:
            yield from (
                (key, details)
                for *_, details in lines[
                    bisect_left(keys, key) : bisect_right(keys, key)
                ]
            )


def find_captures(urls_df: DataFrame, archive_dir: str) -> DataFrame:
    """Look up the distinct captures matching the key of any input ``url``. Null and unknown URLs return no rows.

    Returns ``url_key``, ``page_id``, ``url``, and the file, offset and length of the ``record`` and, for a revisit, of
    its ``original``. Each block is read once, regardless of how many keys it matches. Only the list of parts is sent
    to tasks; it has one row per shuffle partition of the job that wrote it.
    """
    spark = urls_df.sparkSession
    index_dir = Folder(spark, f"{archive_dir}/index").path
    part_rows = (
        spark.read.schema(_PARTS_SCHEMA).parquet(f"{archive_dir}/index_parts").collect()
    )
    parts = sorted(
        (bytes(first_key), bytes(last_key), name)
        for first_key, last_key, name in part_rows
    )
    keys_df = (
        urls_df.select("url")
        .dropna()
        .select(url_key("url").cast("binary").alias("key"))
        .distinct()
    )
    keys_df = keys_df.repartitionByRange("key").sortWithinPartitions("key")
    requests_df = map_partitions(
        keys_df,
        partial(_find_blocks, index_dir, parts),
        "name string, at long, size long, key binary",
    )
    requests_df = requests_df.repartition("name", "at").sortWithinPartitions(
        "name", "at"
    )
    matches_df = map_partitions(
        requests_df, partial(_search_blocks, index_dir), "key binary, details binary"
    )
    capture = F.from_json(F.col("details").cast("string"), _CAPTURE_SCHEMA)
    return matches_df.select(
        F.col("key").cast("string").alias("url_key"), F.inline(F.array(capture))
    )
