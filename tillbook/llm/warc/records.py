"""Build and parse WARC 1.1 records. Each is a separate gzip member, so it can be read by offset and length."""

import base64
import gzip
import hashlib
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 3


class Page(NamedTuple):
    """The page ID and URL that identify a capture."""

    page_id: int
    url: str

    @property
    def record_id(self) -> str:
        """A deterministic record ID, so it is stable across retries and a revisit can derive it without a lookup."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.url} {self.page_id}').urn}>"

    @property
    def target(self) -> str:
        """The target URI, percent-encoded for use in a header."""
        return quote(self.url, safe=string.punctuation)


class Record(NamedTuple):
    """A record's WARC header fields and HTTP body."""

    fields: dict[str, str]
    payload: bytes


def compress(content: bytes) -> bytes:
    """Compress the content into a single gzip member with no timestamp."""
    return gzip.compress(content, _COMPRESSION_LEVEL, mtime=0)


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest of the payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _build_record(fields: dict[str, object], block: bytes) -> bytes:
    header = "".join(
        f"\r\n{name}: {value}"
        for name, value in {**fields, "Content-Length": len(block)}.items()
    )
    return compress(
        b"".join((b"WARC/1.1", header.encode(), _BLANK_LINE, block, _BLANK_LINE))
    )


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, file_name).urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        fields, b"software: tillbook\r\nformat: WARC File Format 1.1\r\n"
    )


def build_capture_record(
    page: Page, payload: bytes, date: str, original: Page | None
) -> bytes:
    """Build a response record, or a revisit record with no payload if the page duplicates ``original``."""
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": page.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": page.target,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
        }
    return _build_record(
        fields, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    )


def parse_capture(gzip_member: bytes) -> Record:
    """Decompress and parse a response or revisit record."""
    header, _, body = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    return Record(
        fields, body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
    )
