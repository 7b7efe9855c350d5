"""Find repeated windows within one shard of spans, which may be far larger than memory.

Spans are streamed to a file as they arrive. Their text, their offset index, the suffix array and
the repeat mask are all memory-mapped, and the results are streamed back.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np

from roomtone.llm.induced_sort import sort_suffixes
from roomtone.llm.spill import Workspace

# Shard encoding: 0 is the end sentinel, 1 terminates a span, and byte values start at 2.
_END, _SEPARATOR, _FIRST_BYTE = np.arange(3, dtype=np.uint16)
_ALPHABET_SIZE = 258

# Index entry: a span's key and the range of shard offsets at which its windows start.
_ENTRY_DTYPE = np.dtype([("key", "V16"), ("first", np.int64), ("stop", np.int64)])


class Span(NamedTuple):
    """A deduplicated span of ``text``, with its 16-byte digest as ``key``."""

    key: bytes
    anchor: int
    copies: int
    text: bytes


def iter_shards(spans: Iterable[Span], shard_bytes: int) -> Iterator[Iterator[Span]]:
    """Lazily group anchor-sorted spans into shards, never splitting an anchor across shards."""

    def assign_shard_ids() -> Iterator[tuple[int, Span]]:
        shard_id, size = 0, 0
        for _, anchor_spans in groupby(spans, attrgetter("anchor")):
            if size >= shard_bytes:
                shard_id, size = shard_id + 1, 0
            for span in anchor_spans:
                size += len(span.text)
                yield shard_id, span

    return (
        map(itemgetter(1), shard)
        for _, shard in groupby(assign_shard_ids(), itemgetter(0))
    )


def _repeated_suffix_mask(
    symbols: np.ndarray, window: int, workspace: Workspace
) -> np.ndarray:
    """Flag suffixes that share their first ``window`` symbols with a suffix array neighbour."""
    suffix_array, lcp = sort_suffixes(symbols, _ALPHABET_SIZE, workspace)
    is_repeated = workspace.array(len(symbols), bool)
    for block in workspace.blocks(len(symbols)):
        max_lcp = np.maximum(lcp[block], lcp[block.start + 1 : block.stop + 1])
        is_repeated[suffix_array[block][max_lcp >= window]] = True
    return is_repeated


def find_shard_repeats(
    shard: Iterable[Span], window: int, workspace: Workspace
) -> Iterator[dict]:
    """Yield the byte range covered by repeated windows in each span that has any.

    A span's windows overlap, so they form a single range. Spans must be sorted by anchor, then by
    copies. A span with multiple copies is repeated in full, so it is added to the suffix array
    only if a single-copy span might match it.
    """
    with workspace.file() as text_file, workspace.file() as entry_file:
        length, candidate_anchor = 0, None
        for key, anchor, copies, text in shard:
            if copies > 1:
                yield {"key": key, "start": 0, "end": len(text)}
            else:
                candidate_anchor, stop = anchor, length + len(text) - window + 1
                entry_file.write(np.array((key, length, stop), _ENTRY_DTYPE).tobytes())
            if anchor == candidate_anchor:
                text_file.write(
                    np.append(np.frombuffer(text, np.uint8) + _FIRST_BYTE, _SEPARATOR)
                )
                length += len(text) + 1
        if not length:
            return
        text_file.write(_END.tobytes())

        is_repeated = _repeated_suffix_mask(
            workspace.mapped(text_file, _END.dtype), window, workspace
        )
        for entry in workspace.mapped(entry_file, _ENTRY_DTYPE):
            key, start, stop = entry.item()
            if len(repeat_offsets := np.flatnonzero(is_repeated[start:stop])):
                yield {
                    "key": key,
                    "start": repeat_offsets[0],
                    "end": repeat_offsets[-1] + window,
                }
