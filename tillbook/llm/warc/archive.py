"""Write pages to deduplicated WARC files and read them back with byte-range reads."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.basics import present
from tillbook.llm.corpus import deduplicate_by_id, to_utf8_bytes
from tillbook.llm.files import new_file, open_file, prepare_task_dir
from tillbook.llm.tasks import map_partitions
from tillbook.llm.warc.index import write_index
from tillbook.llm.warc.records import (
    Page,
    Record,
    build_capture_record,
    build_warcinfo_record,
    parse_capture,
    payload_digest,
)
from tillbook.operators.merging import latest_per_key
from tillbook.operators.rows import repartition_if_small
from tillbook.sources.folders import Folder, scratch

UNDATED = datetime(1970, 1, 1, tzinfo=UTC)
_WRITTEN_RECORDS_SCHEMA = (
    "page_id long, url string, refers_to long, file string, offset long, length long"
)
_PAGES_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"
_CHUNK_BYTES = 4 << 20


def page_url() -> Column:
    """Return the URL to archive a page under, falling back to 'urn:page:<page_id>' if ``url`` is null or blank."""
    return F.ifnull(
        present(F.trim(F.make_valid_utf8("url"))),
        F.concat(F.lit("urn:page:"), "page_id"),
    ).alias("url")


def _write_files(
    folder: str, date: str, file_bytes: int, pages: Iterator[tuple]
) -> Iterator[tuple]:
    """Write WARC files and yield record locations. Names are unique per task attempt, so retries cannot invalidate offsets."""
    for first_page in pages:
        file_name = f"pages-{uuid.uuid4().hex}.warc.gz"
        with new_file(folder, file_name) as file:
            file.write(build_warcinfo_record(file_name, date))
            for page_id, url, payload, original_id, original_url in chain(
                [first_page], pages
            ):
                original = (
                    None
                    if original_id in (None, page_id)
                    else Page(original_id, original_url)
                )
                gzip_member = build_capture_record(
                    Page(page_id, url), payload, date, original
                )
                yield page_id, url, original and original_id, file_name, file.tell(), len(
                    gzip_member
                )
                file.write(gzip_member)
                if file.tell() >= file_bytes:
                    break


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime = UNDATED,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    block_lines: int = 1000,
) -> None:
    """Write and index one record per (``page_id``, ``url``, ``html``) row. Fail if a committed archive already exists.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is written as
    a response and the rest as revisits. A null ``html`` becomes an empty payload, and ``page_url`` provides a fallback
    for missing URLs. Rows with a null ID are dropped, and the rest are deduplicated by ID.
    """
    spark = pages.sparkSession
    captured_utc = captured_at.astimezone(UTC)
    if Folder(spark, f"{archive_dir}/index_parts").exists():
        raise FileExistsError(f"There is an archive in {archive_dir} already.")
    pages = repartition_if_small(
        deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id", "html")
    )
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        page_url(),
        to_utf8_bytes("html").alias("payload"),
    )
    pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    eligible_df = pages.filter(F.length("payload") >= min_revisit_bytes).drop("payload")
    originals_df = latest_per_key(
        eligible_df, ["content"], ["page_id"], F.count("*").alias("copies")
    ).filter(F.col("copies") > 1)
    write = partial(
        _write_files,
        prepare_task_dir(spark, f"{archive_dir}/records"),
        f"{captured_utc:%FT%TZ}",
        file_bytes,
    )
    with scratch(spark) as materialise:
        originals_df = materialise(
            originals_df.drop("copies").toDF("content", "original_id", "original_url")
        )
        written_df = materialise(
            map_partitions(
                pages.join(originals_df, "content", "left").drop("content"),
                write,
                _WRITTEN_RECORDS_SCHEMA,
            )
        )
        captures_df = written_df.select(
            "page_id",
            "url",
            "refers_to",
            F.struct("file", "offset", "length").alias("record"),
        )
        responses_df = captures_df.filter(F.col("refers_to").isNull())
        revisits_df = captures_df.join(
            responses_df.select("page_id", "record").toDF("refers_to", "original"),
            "refers_to",
        )
        captures_df = materialise(
            revisits_df.unionByName(responses_df, allowMissingColumns=True)
        )
        write_index(
            captures_df, archive_dir, f"{captured_utc:%Y%m%d%H%M%S}", block_lines
        )


def _read_records(folder: str, places: Iterator[tuple]) -> Iterator[tuple]:
    @lru_cache(maxsize=8)
    def read_response(file: str, offset: int, length: int) -> Record:
        with open_file(folder, file) as reader:
            return parse_capture(reader.read_at(length, offset))

    for file_name, locations in groupby(places, itemgetter(0)):
        with open_file(folder, file_name) as file:
            for _, offset, length, url, original in locations:
                record = parse_capture(file.read_at(length, offset))
                response = read_response(**original) if original else record
                digest = payload_digest(response.payload)
                if record.fields["WARC-Payload-Digest"] != f"sha1:{digest}":
                    raise ValueError(
                        f"The payload of the record at byte {offset} of {file_name} is damaged."
                    )
                refers_to = int(response.fields["WARC-Page-ID"]) if original else None
                page_id, record_type = (
                    int(record.fields["WARC-Page-ID"]),
                    record.fields["WARC-Type"],
                )
                yield page_id, url, record_type, refers_to, digest, response.payload


def read_pages(captures_df: DataFrame, archive_dir: str) -> DataFrame:
    """Read the records located by ``find_captures``, in offset order within each file.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest`` and ``payload``. For a revisit,
    ``refers_to`` and ``payload`` come from the original response. Fails if a payload does not match its digest.
    """
    spark = captures_df.sparkSession
    locations_df = captures_df.select("record.*", "url", "original")
    chunk_id = F.floor(F.col("offset") / _CHUNK_BYTES)
    locations_df = locations_df.repartition(
        2 * spark.sparkContext.defaultParallelism, "file", chunk_id
    )
    read = partial(_read_records, Folder(spark, f"{archive_dir}/records").path)
    return map_partitions(
        locations_df.sortWithinPartitions("file", "offset"), read, _PAGES_SCHEMA
    )
