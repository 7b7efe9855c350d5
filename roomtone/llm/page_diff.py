"""Extract the main text of web pages by diffing each page against its nearest neighbour by URL.

Pages with similar paths on the same host tend to share a template. Their lines are aligned by
longest common subsequence (LCS), and the shared lines are removed as boilerplate.

Diffing alone keeps adverts and menus that vary between pages, and removes paragraphs that two
articles happen to share. Markup hints, where available, correct both errors.
"""

import re
from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, chain
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    get,
    inline,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    regexp_extract,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomtone.functions.evaluation import let
from roomtone.llm.columns import to_valid_text
from roomtone.llm.html_lines import Line, Zone, read_lines
from roomtone.operators.ranges import constant_array, range_bounds, range_index
from roomtone.session import get_shuffle_partitions

_RESULT_SCHEMA = (
    "page_id bigint, url string, text string, partner_id bigint, shared_lines bigint"
)

# An optional scheme and user, then the host, an optional port, and the path.
_URL_PATTERN = (
    r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^?#]*)"
)
_PATH_SEGMENT_PATTERN = re.compile("[^/]+")

_PAGES_PER_BATCH = 256

# Near-duplicates reveal nothing about the template. A page counts as one if it has no unique lines,
# or if its longest line is shared and unique lines make up less than this fraction of its text.
_MIN_UNIQUE_FRACTION = 0.2


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` with each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for item in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == item))
        )
    return lengths


def _lcs_mask(left: list[int], right: list[int]) -> list[bool]:
    """Flag the items of ``left`` in an LCS with ``right``, using linear space (Hirschberg)."""
    prefix_len = len(commonprefix([left, right]))
    suffix_len = len(commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]]))
    left, right = (
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )
    if len(left) < 2 or not right:
        inner_mask = [item in right for item in left]
    else:
        mid = len(left) // 2
        left_array = np.array(left)
        right_array = np.array(right)
        backward_lengths = _lcs_lengths(left_array[mid:][::-1], right_array[::-1])[::-1]
        split = int(
            np.argmax(_lcs_lengths(left_array[:mid], right_array) + backward_lengths)
        )
        inner_mask = _lcs_mask(left[:mid], right[:split]) + _lcs_mask(
            left[mid:], right[split:]
        )
    return [True] * prefix_len + inner_mask + [True] * suffix_len


def shared_lines(left: Sequence[str], right: Sequence[str]) -> list[bool]:
    """Flag the lines of ``left`` that are in a longest common subsequence with ``right``."""
    line_ids = {text: line_id for line_id, text in enumerate(set(left) & set(right))}
    common_ids = (
        [line_ids[text] for text in side if text in line_ids] for side in (left, right)
    )
    mask = iter(_lcs_mask(*common_ids))
    return [text in line_ids and next(mask) for text in left]


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    host: str
    path: str
    guest: bool
    lines: list[Line]

    def nearness(self, other: "_Page") -> tuple[int, int]:
        """Return the length of the common path prefix as ``(segments, characters)``."""
        segments = commonprefix(
            [_PATH_SEGMENT_PATTERN.findall(page.path) for page in (self, other)]
        )
        return len(segments), len(commonprefix([self.path, other.path]))


def _is_near_duplicate(lines: list[Line], shared: list[bool]) -> bool:
    lengths = [
        (len(line.text), is_shared)
        for line, is_shared in zip(lines, shared, strict=True)
    ]
    unique_chars = sum(length for length, is_shared in lengths if not is_shared)
    return not unique_chars or (
        max(lengths)[1]
        and unique_chars < _MIN_UNIQUE_FRACTION * sum(n for n, _ in lengths)
    )


def _diff_with_nearest_page(
    page: _Page, neighbours: Sequence[_Page | None]
) -> tuple[int | None, list[bool]]:
    """Return the id of the nearest non-duplicate page on the same host and a shared-line mask."""
    texts = [line.text for line in page.lines]
    same_host = (
        other for other in neighbours if other and page.host and other.host == page.host
    )
    for partner in sorted(same_host, key=page.nearness, reverse=True):
        shared = shared_lines(texts, [line.text for line in partner.lines])
        if not _is_near_duplicate(page.lines, shared):
            return partner.page_id, shared
    return None, [False] * len(texts)


def _apply_markup_hints(lines: list[Line], drop_mask: list[bool]) -> list[bool]:
    """Adjust the mask to drop lines outside the marked main content and keep prose within it."""
    best_zone = max([Zone.UNMARKED, *(line.zone for line in lines)])
    return [
        line.zone < best_zone
        or (is_dropped and not (line.prose and best_zone >= Zone.MAIN))
        for line, is_dropped in zip(lines, drop_mask, strict=True)
    ]


def _extract_batches(
    batches: Iterator[pa.RecordBatch], trust_markup: bool, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Extract the main text of URL-sorted pages, holding three pages in memory at a time."""

    def iter_pages() -> Iterator[_Page]:
        for batch in batches:
            for *metadata, html in zip(*batch.columns, strict=True):
                yield _Page(
                    *(value.as_py() for value in metadata), read_lines(html.as_py())
                )

    def iter_results() -> Iterator[dict]:
        window: deque[_Page | None] = deque([None, None], maxlen=3)
        for incoming in chain(iter_pages(), [None]):
            window.append(incoming)
            prev_page, page, next_page = window
            if page and not page.guest:
                partner_id, shared = _diff_with_nearest_page(
                    page, (prev_page, next_page)
                )
                drop_mask = (
                    _apply_markup_hints(page.lines, shared) if trust_markup else shared
                )
                main_lines = (
                    line.text for i, line in enumerate(page.lines) if not drop_mask[i]
                )
                row = (
                    page.page_id,
                    page.url,
                    "\n\n".join(main_lines),
                    partner_id,
                    sum(shared),
                )
                yield dict(zip(schema.names, row, strict=True))

    for rows in batched(iter_results(), _PAGES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _assign_page_blocks(sort_keys: DataFrame, num_blocks: int) -> tuple[Column, int]:
    """Return each page's range partitions by ``order``, and the number of partitions.

    Each partition's first and last pages are replicated to the adjacent one, flagged as ``guest``.
    """
    lower_bounds = range_bounds(sort_keys, col("order"), num_blocks)
    block_id = range_index(col("order"), lower_bounds, "string")
    max_keys = [
        key
        for _, key in sorted(sort_keys.groupBy(block_id).agg(F.max("order")).collect())
    ]

    def build_assignments(block: Column) -> Column:
        def replicate(offset: int, bounds: list[str], bound_idx: Column) -> Column:
            is_boundary = get(constant_array(bounds, "string"), bound_idx) == col(
                "order"
            )
            return when(is_boundary, assign(offset))

        def assign(offset: int) -> Column:
            return struct(
                (block + offset).alias("block"), lit(offset != 0).alias("guest")
            )

        return array(
            assign(0),
            replicate(-1, lower_bounds, block - 1),
            replicate(1, max_keys[:-1], block),
        )

    return array_compact(let(block_id, build_assignments)), len(lower_bounds) + 1


def extract_main_text(
    pages: DataFrame, trust_markup: bool = True, num_blocks: int | None = None
) -> DataFrame:
    """Extract the main ``text`` from each row of ``page_id``, ``url`` and ``html``.

    Returns only ``page_id``, ``url``, ``text`` (blocks joined by blank lines), the ``partner_id``
    it was diffed against, and the number of ``shared_lines``. The partner is the nearer of the two
    neighbours by path (the earlier on a tie), excluding near-duplicates and duplicate rows. Pages
    with no partner, such as those with a null or hostless URL, rely on markup alone. Null HTML
    yields empty text. If ``trust_markup`` is false, the result is the plain diff.

    Pages are shuffled once, into up to ``num_blocks`` URL range partitions. A large host can span
    many partitions, and the boundaries do not affect the result.
    """
    url = to_valid_text("url")
    host = lower(regexp_extract(url, _URL_PATTERN, 1))
    path = regexp_extract(url, _URL_PATTERN, 2)
    page_id = col("page_id").cast("bigint")
    sort_key = concat_ws(" ", host, path, lpad(F.hex(page_id), 16, "0"))
    metadata_cols = ("page_id", "url", "host", "path")
    parsed = pages.select(
        page_id, make_valid_utf8("url"), host, path, to_valid_text("html"), sort_key
    )
    parsed = parsed.toDF(*metadata_cols, "html", "order")

    target_blocks = num_blocks or get_shuffle_partitions(pages.sparkSession)
    assignments, block_count = _assign_page_blocks(
        parsed.select("order"), target_blocks
    )
    sorted_pages = (
        parsed.select("*", inline(assignments))
        .repartitionById(block_count, "block")
        .sortWithinPartitions("order", "url", xxhash64("html"))
    )
    schema = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA))
    extract = partial(_extract_batches, trust_markup=trust_markup, schema=schema)
    return sorted_pages.select(*metadata_cols, "guest", "html").mapInArrow(
        extract, _RESULT_SCHEMA
    )
