"""Web archives (ISO 28500) with a two-level capture index.

An archive directory contains the WARC files in ``records``, the sorted, block-compressed index in ``index``, and the
``index_parts`` table, which is committed last. Files not referenced by the index are orphans from failed tasks.
"""

from tillbook.llm.warc.archive import page_url, read_pages, write_archive
from tillbook.llm.warc.index import find_captures, url_key

__all__ = ["find_captures", "page_url", "read_pages", "url_key", "write_archive"]
