"""Word-level fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

In every *span* (a sliding window of consecutive words), the k-gram with the minimum hash is
selected. Two texts that share a whole span therefore share a fingerprint at the same offset in it.
"""

from collections.abc import Sequence

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Lowercases A-Z, keeps digits, a-z and non-ASCII bytes, and maps everything else to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def ngram_length(span: int) -> int:
    """Return k for a span. Larger k gives fewer chance matches; smaller k, fewer fingerprints."""
    return span - span * 2 // 5


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * _HASH_MULTIPLIER
    return hashes ^ (hashes >> np.uint64(29))


class Words:
    """The normalized words of a batch of texts, indexed consecutively across the batch."""

    def __init__(self, texts: Sequence[bytes]):
        self._data = b" ".join([b"", *texts, b" " * 8]).translate(_NORMALIZATION_TABLE)
        in_word = np.frombuffer(self._data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self._firsts = np.searchsorted(self._starts, text_starts)
        self.counts = np.diff(self._firsts)
        self._hashes = self._hash_words()

    def _hash_words(self) -> np.ndarray:
        """Hash each word's length and first and last eight bytes. Matches are verified later."""
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        lengths = self._ends - self._starts
        read_lengths = np.minimum(lengths, 8)
        mask = _LOW_BYTE_MASKS[read_lengths]
        head = uint64_view[self._starts] & mask
        tail = uint64_view[self._ends - read_lengths] & mask
        return _mix_hashes(_mix_hashes(head + lengths.astype(np.uint64)) + tail)

    def winnow(self, span: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word indices and hashes of fingerprints covering every span of every text."""
        k = ngram_length(span)
        ngram_count = len(self._hashes) - k + 1
        span_count = len(self._hashes) - span + 1
        if span_count < 1:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        ngram_hashes = np.zeros(ngram_count, np.uint64)
        for offset in range(k):
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes += self._hashes[offset : offset + ngram_count]
        ngram_hashes = _mix_hashes(ngram_hashes)

        # Pack each k-gram's offset in the span into the low bits, so ties go to the leftmost one.
        offset_mask = np.uint64((1 << span.bit_length()) - 1)
        high_bits = ngram_hashes & ~offset_mask
        minima = high_bits[:span_count].copy()
        for offset in range(1, span - k + 1):
            np.minimum(
                minima,
                high_bits[offset : offset + span_count] | np.uint64(offset),
                out=minima,
            )

        span_starts = np.arange(span_count)
        within_text = (
            span_starts + span <= np.repeat(self._firsts[1:], self.counts)[:span_count]
        )
        is_selected = np.zeros(ngram_count, bool)
        is_selected[
            (span_starts + (minima & offset_mask).view(np.int64))[within_text]
        ] = True
        word_indices = np.flatnonzero(is_selected)
        return word_indices, ngram_hashes[word_indices].view(np.int64)

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Map each word index to the index of the text that contains it."""
        return np.searchsorted(self._firsts, word_indices, side="right") - 1

    def context(self, word_index: int, text_index: int, span: int) -> dict:
        """Return a fingerprint's position in its text, k-gram, and context words within a span."""
        k = ngram_length(span)
        start = max(word_index - (span - k), self._firsts[text_index])
        end = min(word_index + span, self._firsts[text_index + 1])
        words = self._data[self._starts[start] : self._ends[end - 1]].split()
        offset = word_index - start
        return {
            "first": word_index - self._firsts[text_index],
            "last": word_index - self._firsts[text_index] + k - 1,
            "gram": b" ".join(words[offset : offset + k]),
            "before": words[:offset][::-1],
            "after": words[offset + k :],
        }
