"""Main-text extraction that diffs each web page against its neighbours in URL order.

Pages on the same host that are adjacent when sorted by path usually share a template. Their lines
are aligned by longest common subsequence, and shared lines are removed as boilerplate. Markup
heuristics handle what diffing cannot: ads and menus that vary between pages are also removed, and
a paragraph in a marked-up article is kept even if a neighbour quotes it.

Each page is parsed once and its lines are shuffled once. Large hosts are spread across tasks.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    when,
)

from queuemill.llm.alignment import longest_common_subsequence
from queuemill.llm.batches import map_batches
from queuemill.llm.corpus import sanitize_text
from queuemill.llm.markup import FURNITURE, extract_text_lines
from queuemill.llm.neighbours import with_neighbours

# A page's lines: newline-joined text, plus a hash, a zone byte and a prose flag byte per line.
_LINES_SCHEMA = "STRUCT<texts: STRING, hashes: BINARY, zones: BINARY, prose: BINARY>"


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and the number of ``shared_lines`` per row.

    The text has one article block per line, and is empty for a null or empty page. If the markup
    identifies a non-empty article or main content area, the rest of the page is dropped.

    A page's neighbours are the previous and next pages on its host, ordered by path and query
    with ties broken by ``page_id``. A neighbour that contains all of the page's text, such as a
    duplicate row, is treated as a copy and skipped. If a page is the only one on its host, or its
    URL is null or has no host, only the markup heuristics apply.

    Pages may be any length, other columns are ignored, and empty input returns no rows.
    """
    url = sanitize_text("url")
    parsed = pages.select(
        "page_id",
        "url",
        lower(regexp_extract(url, "://([^/?#]*)", 1)).alias("host"),
        regexp_extract(url, "://[^/?#]*([^#]*)", 1).alias("path"),
        arrow_udf(_parse_pages, _LINES_SCHEMA)(sanitize_text("html")).alias("lines"),
    )
    fingerprint = struct("host", "lines.hashes")
    paired = with_neighbours(parsed, ["host", "path", "page_id"], fingerprint)
    host = nullif("host", lit(""))
    neighbour_hashes = [
        when(col(f"{side}.host") == host, col(f"{side}.hashes")).alias(side)
        for side in ("previous", "following")
    ]
    return map_batches(
        paired.select("page_id", "url", "lines.*", *neighbour_hashes),
        lambda: _remove_boilerplate_batch,
        "page_id BIGINT, url STRING, text STRING, shared_lines INT",
    )


def _parse_pages(pages: pa.Array) -> pa.Array:
    texts, hashes, zones, prose = [], [], [], []
    for page in pages:
        lines = extract_text_lines(page.as_py())
        texts.append(
            "\n".join("" if line.zone == FURNITURE else line.text for line in lines)
        )
        hashes.append(
            b"".join(xxhash.xxh3_64_digest(line.text.encode()) for line in lines)
        )
        zones.append(bytes(line.zone for line in lines))
        prose.append(bytes(line.is_prose for line in lines))
    binary_arrays = [pa.array(column, pa.binary()) for column in (hashes, zones, prose)]
    names = ["texts", "hashes", "zones", "prose"]
    return pa.StructArray.from_arrays(
        [pa.array(texts, pa.string()), *binary_arrays], names
    )


def _remove_boilerplate_batch(pages: pa.RecordBatch) -> dict:
    names = "texts", "hashes", "zones", "prose", "previous", "following"
    texts, counts = zip(
        *map(_remove_boilerplate, *(pages[name].to_pylist() for name in names))
    )
    return {
        "page_id": pages["page_id"],
        "url": pages["url"],
        "text": texts,
        "shared_lines": counts,
    }


def _remove_boilerplate(
    texts: str, hashes: bytes, zones: bytes, prose: bytes, *neighbours: bytes | None
) -> tuple[str, int]:
    line_hashes = memoryview(hashes).cast("q").tolist()
    candidates = [i for i, zone in enumerate(zones) if zone != FURNITURE]
    shared = set()
    for neighbour in filter(None, neighbours):
        pairs = longest_common_subsequence(
            line_hashes, memoryview(neighbour).cast("q").tolist()
        )
        aligned = {i for i, _ in pairs}
        if not aligned.issuperset(candidates):
            shared |= aligned

    remaining = [i for i in candidates if i not in shared or prose[i]]
    best_zone = max((zones[i] for i in remaining), default=None)
    lines = texts.split("\n")
    return "\n".join(lines[i] for i in remaining if zones[i] == best_zone), len(shared)
