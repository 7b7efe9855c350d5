"""Split texts into overlapping spans so that identical windows share the same anchor.

The *anchor* of a byte window is its minimizer, the minimum hash of its n-grams, so it depends only
on the window's contents. Consecutive windows usually share an anchor and together form a *span*.
Every window of a text belongs to exactly one span.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOW_BATCH_SIZE = 1 << 16


class AnchoredSpans(NamedTuple):
    """Byte ranges, their anchors, and whether each anchor's n-gram recurs within its range."""

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


class SpanSplitter:
    """Splits texts into spans of ``window``-byte windows, anchored by n-grams of ``gram`` bytes.

    A span contains at most ``window`` windows, so any two of its windows overlap.
    """

    def __init__(self, window: int, gram: int):
        self._window, self._gram = window, gram
        self._powers, self._inverse_powers = (
            np.cumprod(np.full(_WINDOW_BATCH_SIZE + window, base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )

    def _gram_hashes(self, data: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumulative_sum(
            data * self._powers[1 : len(data) + 1], include_initial=True
        )
        hashes = prefix_sums[self._gram :] - prefix_sums[: -self._gram]
        return (hashes * self._inverse_powers[: len(hashes)]).view(np.int64)

    def _sliding_minima(self, hashes: np.ndarray) -> np.ndarray:
        width = 1
        target_width = self._window - self._gram + 1
        while width < target_width:
            step = min(width, target_width - width)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step
        return hashes

    def cut(self, data: np.ndarray, text_ends: np.ndarray) -> Iterator[AnchoredSpans]:
        """Yield batches of spans for the texts concatenated in ``data``."""
        window, offset = self._window, 0
        while offset + window <= len(data):
            stop = min(offset + _WINDOW_BATCH_SIZE + window - 1, len(data))
            ends = text_ends[
                slice(*np.searchsorted(text_ends, [offset, stop], side="right"))
            ]
            # Split a text only if it exceeds one batch, so identical texts get identical spans.
            ends = ends if len(ends) else np.array([stop])
            spans = self._cut_piece(data[offset : ends[-1]], ends - offset)
            yield spans._replace(starts=spans.starts + offset, ends=spans.ends + offset)
            offset = ends[-1] if ends[-1] in text_ends else stop - window + 1

    def _cut_piece(self, data: np.ndarray, text_ends: np.ndarray) -> AnchoredSpans:
        window = self._window
        hashes = self._gram_hashes(data)
        anchors = self._sliding_minima(hashes)
        same_anchor = anchors[1:] == anchors[:-1]
        bounds = np.concatenate(
            [[0], np.flatnonzero(~same_anchor) + 1, text_ends, text_ends - window + 1]
        )
        bounds = np.unique(np.clip(bounds, 0, len(anchors)))
        enclosing_text_ends = text_ends[
            np.searchsorted(text_ends, bounds[:-1], side="right")
        ]
        within_text = bounds[:-1] + window <= enclosing_text_ends
        starts = bounds[:-1][within_text]
        stops = bounds[1:][within_text]

        span_counts = (stops - starts - 1) // window + 1
        span_indices = np.arange(span_counts.sum()) - np.repeat(
            span_counts.cumsum() - span_counts, span_counts
        )
        starts = np.repeat(starts, span_counts) + span_indices * window
        stops = np.minimum(np.repeat(stops, span_counts), starts + window)

        # An anchor recurs if it is a window's first n-gram and is also the next window's anchor.
        recurrences = np.flatnonzero(
            same_anchor & (hashes[: len(same_anchor)] == anchors[:-1])
        )
        recurs = np.searchsorted(recurrences, starts) < np.searchsorted(
            recurrences, stops - 1
        )
        return AnchoredSpans(starts, stops + window - 1, anchors[starts], recurs)
