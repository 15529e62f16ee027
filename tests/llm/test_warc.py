import gzip

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import LONG_TEXT, create_df
from tests.support import to_dicts, index_by_key
from tillbook.llm.warc import (
    find_captures,
    page_url,
    read_pages,
    url_key,
    write_archive,
)

# Synthetic pages. One payload mimics a WARC record, and one URL attempts CRLF header injection.
PAGES = {
    1: ("http://a.example.com/1", "<p>same</p>"),
    2: ("https://www.b.example.org/é x?q=1#top", "<p>same</p>"),
    3: (None, None),
    4: ("", ""),
    5: (
        "http://a.example.com/\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n😀\r\n\r\n",
    ),
    6: ("http://a.example.com/long", LONG_TEXT),
    **{
        page_id: ("http://hot.example.com/", f"<p>{page_id}</p>")
        for page_id in range(100, 140)
    },
}


def create_pages_df(spark, rows):
    pages_df = create_df(
        spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )
    return pages_df.withColumns(
        dict.fromkeys(("payload", "content", "record", "key"), F.lit("extra"))
    )


def create_urls_df(spark, *urls):
    return create_df(spark, [(url,) for url in urls], url=pa.string())


def read_archived_pages(rows, archive_dir):
    return read_pages(
        find_captures(rows.select(page_url()), str(archive_dir)), str(archive_dir)
    )


@pytest.fixture(scope="module")
def rows(spark):
    page_rows = [(page_id, *page) for page_id, page in PAGES.items()]
    return create_pages_df(
        spark, [*page_rows, page_rows[0], (None, "http://lost.example.com/", "lost")]
    )


@pytest.fixture(scope="module")
def archive(rows, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    write_archive(rows, str(archive_dir), file_bytes=2000, block_lines=3)
    return archive_dir


def test_pages_round_trip_and_duplicate_payloads_refer_to_max_page_id(rows, archive):
    actual = index_by_key(
        read_archived_pages(rows, archive),
        "page_id",
        "payload",
        "record_type",
        "refers_to",
    )
    revisits = {1: 2, 3: 4}
    assert actual == {
        page_id: (
            (html or "").encode(),
            "revisit" if page_id in revisits else "response",
            revisits.get(page_id),
        )
        for page_id, (_, html) in PAGES.items()
    }


def test_output_files_are_valid_warc(archive):
    record_types = []
    files = list((archive / "records").iterdir())
    for path in files:
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            version, *lines = header.decode("ascii").split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            length = int(fields["Content-Length"])
            assert (version, remaining[length : length + 4]) == (
                "WARC/1.1",
                b"\r\n\r\n",
            )
            record_types.append(fields["WARC-Type"])
            remaining = remaining[length + 4 :]
    assert [
        record_types.count(record_type)
        for record_type in ("warcinfo", "revisit", "response")
    ] == [len(files), 2, len(PAGES) - 2]


def test_lookup_reads_only_index_blocks_covering_key(spark, rows, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_archive(rows, str(tmp_path), block_lines=2)
    for index_path in (tmp_path / "index").glob("*.idx"):
        with index_path.with_suffix(".cdxj.gz").open("r+b") as cdxj_file:
            for first_key, last_key, offset, length in map(
                bytes.split, index_path.read_bytes().splitlines()
            ):
                if not first_key <= b"com,example,hot)/" <= last_key:
                    cdxj_file.seek(int(offset))
                    cdxj_file.write(bytes(int(length)))
    urls_df = create_urls_df(
        spark, "https://WWW.hot.example.com:443", "hot.example.com/", "zz.zz", None
    )
    captures_df = find_captures(urls_df, str(tmp_path))
    assert sorted(row["page_id"] for row in to_dicts(captures_df)) == list(
        range(100, 140)
    )


def test_url_key_reverses_host(spark):
    expected = {
        "http://user@www2.Blog.Example.com:8080/A?y=1&x=2#top": "com,example,blog:8080)/a?x=2&y=1",
        "https://example.com": "com,example)/",
        "example.com/a b": "com,example)/a%20b",
    }
    assert (
        index_by_key(
            create_urls_df(spark, *expected).withColumn("key", url_key("url")),
            "url",
            "key",
        )
        == expected
    )


def test_skips_deduplication_below_min_revisit_bytes_and_rejects_overwrite(
    spark, tmp_path
):
    pages_df = create_pages_df(
        spark, [(1, "a", "x"), (2, "b", "x"), (3, "c", "xy"), (4, "d", "xy")]
    )
    write_archive(pages_df, str(tmp_path), min_revisit_bytes=2)
    assert index_by_key(
        read_archived_pages(pages_df, tmp_path), "page_id", "refers_to"
    ) == {1: None, 2: None, 3: 4, 4: None}
    with pytest.raises(FileExistsError):
        write_archive(pages_df, str(tmp_path))


def test_empty_input(spark, tmp_path):
    write_archive(create_pages_df(spark, []), str(tmp_path))
    assert read_pages(
        find_captures(create_urls_df(spark, "example.com"), str(tmp_path)),
        str(tmp_path),
    ).isEmpty()
