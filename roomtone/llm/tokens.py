"""Text encoding with a public tokenizer and per-segment caching.

The supported tokenizers never extend a pre-token from a word into the whitespace, comma or period
that follows it. Splitting a text at those boundaries yields *segments* whose concatenated token ids
equal those of the whole text. A worker can therefore encode each distinct segment once, and an edit
can be re-encoded without the rest of its document.
"""

import os
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from roomtone.llm.columns import get_bytes_and_offsets, from_bytes

ID_TYPE = np.dtype("<u4")

# Bytes of text to encode per chunk. The intermediate arrays are many times larger.
CHUNK_BYTES = 3 << 20

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Per-worker cache limits: number of segments, and total bytes of segments and their token ids.
_MAX_CACHED_SEGMENTS = 1_500_000
_MAX_CACHED_BYTES = 64 << 20

# Uncached segments are tokenized in runs of up to this many, which halves the cost per segment.
_RUN = 64

# Sample text with the word boundaries that unsupported tokenizers merge across.
_BOUNDARY_PROBE = "One two.\n\nIt's  3,4 of a.b;\r\n\tend:\nnext, last "


def tokenizer_path(filename: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def pack_ids(ids: list[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, ID_TYPE).tobytes()


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table that flags the byte pairs that may end a whitespace character."""
    is_suffix = np.zeros((256, 256), bool)
    for *prefix, last in map(str.encode, WHITE_SPACE):
        is_suffix[prefix[-1] if prefix else slice(None), last] = True
    return is_suffix.ravel()


_WHITESPACE_SUFFIX_TABLE = _build_whitespace_suffix_table()


def _follows_word(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    high, low = (
        data.take(offsets - lag, mode="clip").astype(np.uint16) for lag in (2, 1)
    )
    return ~_WHITESPACE_SUFFIX_TABLE.take(high << 8 | low)


def _is_space_or_newline(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord("\n"))


def _segment_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    is_boundary = np.append(_is_space_or_newline(data), True)
    whitespace_offsets = np.flatnonzero(is_boundary[:-1])
    is_boundary[whitespace_offsets[~_follows_word(data, whitespace_offsets)]] = False
    punctuation_offsets = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    previous_lower = data.take(punctuation_offsets - 1) | 0x20
    is_boundary[punctuation_offsets] = (previous_lower >= ord("a")) & (
        previous_lower <= ord("z")
    )
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


class EncodedBatch(NamedTuple):
    """A batch's ``segments``, their packed token ``ids``, and the segment offsets of each text."""

    segments: pa.Array
    ids: pa.Array
    text_bounds: np.ndarray


class _CachingTokenizer:
    """A tokenizer that caches the token ids of previously encoded segments."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.post_processor = None
        self._segments = self._ids = pa.array([], pa.large_binary())

    def plain_ids(self, text: str) -> list[int]:
        """Return the token ids of one text, bypassing segmentation and the cache."""
        return self._tokenizer.encode(text).ids

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Split texts into segments and encode them, tokenizing only the cache misses."""
        data, text_bounds = get_bytes_and_offsets(texts)
        bounds = _segment_bounds(data, text_bounds)
        segments = from_bytes(data, bounds)
        dict_encoded = segments.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return EncodedBatch(segments, ids, np.searchsorted(bounds, text_bounds))

    def _look_up(self, distinct_segments: pa.Array) -> pa.Array:
        match_indices = pc.index_in(self._segments, distinct_segments)
        cache_indices = np.full(len(distinct_segments), -1)
        cache_indices[match_indices.drop_null()] = pc.indices_nonzero(
            match_indices.is_valid()
        )
        misses = distinct_segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._segments) + np.arange(len(misses))
        segments = pa.concat_arrays([self._segments, misses])
        ids = pa.concat_arrays([self._ids, self._encode_new(misses)])

        # Frequent segments tend to be cached early, so evict the newest entries first.
        cumulative_bytes = (
            get_bytes_and_offsets(segments)[1] + get_bytes_and_offsets(ids)[1]
        )
        cache_size = min(
            _MAX_CACHED_SEGMENTS,
            np.searchsorted(cumulative_bytes, _MAX_CACHED_BYTES) - 1,
        )
        self._segments, self._ids = segments[:cache_size], ids[:cache_size]
        return ids.take(cache_indices)

    def _encode_new(self, segments: pa.Array) -> pa.Array:
        """Encode uncached segments, concatenating them where a token boundary is guaranteed."""
        data, bounds = get_bytes_and_offsets(segments)
        is_run_start = ~(
            _is_space_or_newline(data[bounds[:-1]]) & _follows_word(data, bounds[:-1])
        )
        is_run_start[::_RUN] = True
        char_ends = np.cumsum(pc.utf8_length(segments.view(pa.large_string())))

        ids = []
        id_ends = [np.zeros(1, np.int64)]
        token_count = 0
        for first, stop in pairwise(
            [*np.flatnonzero(is_run_start).tolist(), len(segments)]
        ):
            encoding = self._tokenizer.encode(
                data[bounds[first] : bounds[stop]].tobytes().decode()
            )
            relative_ends = char_ends[first:stop] - (
                char_ends[first - 1] if first else 0
            )
            id_ends.append(
                token_count
                + np.searchsorted(
                    [start for start, _ in encoding.offsets], relative_ends
                )
            )
            ids.append(pack_ids(encoding.ids))
            token_count += len(encoding)
        packed = np.frombuffer(b"".join(ids), np.uint8)
        return from_bytes(packed, np.concatenate(id_ends) * ID_TYPE.itemsize)


class Encoder:
    """A tokenizer loaded from a ``tokenizers`` JSON file, for use in Spark tasks.

    The file is read once and broadcast; its size does not depend on the corpus. A tokenizer is
    rejected if its per-segment ids differ from its whole-text ids. No special tokens are added.
    """

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _CachingTokenizer(definition)
        segments = tokenizer.encode(pa.array([_BOUNDARY_PROBE])).segments.to_pylist()
        segmented_ids = chain.from_iterable(
            tokenizer.plain_ids(segment.decode()) for segment in segments
        )
        if list(segmented_ids) != tokenizer.plain_ids(_BOUNDARY_PROBE):
            raise ValueError(
                f"the tokenizer {path} does not split text at the ends of words"
            )
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def _vocabulary(self) -> _CachingTokenizer:
        # A worker keeps its copy of a broadcast value, so its tasks share one tokenizer and cache.
        state = self._shared.value
        if "vocabulary" not in state:
            state["vocabulary"] = _CachingTokenizer(state["definition"])
        return state["vocabulary"]

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode a chunk of non-null texts, about `CHUNK_BYTES` in total."""
        encoded = self._vocabulary().encode(texts)
        # Otherwise Arrow retains the memory of freed hash tables for the worker's lifetime.
        pa.default_memory_pool().release_unused()
        return encoded

    def count(self, text: str) -> int:
        """Count the tokens in one short text."""
        return len(self._vocabulary().plain_ids(text))
