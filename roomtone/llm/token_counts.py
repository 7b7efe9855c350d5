"""Incremental token counts that avoid re-encoding whole documents after an edit.

Each document stores a segment tree in the ``token_tree`` column. A leaf covers a short run of whole
pre-tokens, and every node holds the character and token counts of its subtree, so the root holds
the document total. An edit locates its leaves by character count, re-encodes only those, and
updates their ancestors. The trees are plain arrays that can be stored with the documents.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_sort, col, collect_list, struct

from roomtone.llm.columns import (
    get_bytes_and_offsets,
    make_chunked_udf,
    make_row_udf,
    temp_column_name,
    to_valid_text,
    expand_struct,
)
from roomtone.llm.tokens import ID_TYPE, CHUNK_BYTES, WHITE_SPACE, Encoder

# Segments per new leaf. A leaf is split when edits grow it beyond four times this size.
LEAF_SEGMENTS = 16

# Matches a word with its leading whitespace. The tokenizer splits at both ends of a match.
_SEGMENT_PATTERN = re.compile(f"[{WHITE_SPACE}]*+[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")

_TREE_FIELD = "token_tree: struct<chars: array<int>, tokens: array<int>>"
_COUNTED_SCHEMA = f"struct<n_tokens: bigint, {_TREE_FIELD}>"
_EDITED_SCHEMA = f"""struct<
    text: string, n_tokens: bigint, {_TREE_FIELD}, n_tokens_before: bigint, reencoded_chars: bigint>"""


def _build_sum_tree(leaves: list[int]) -> list[int]:
    """Build an array-backed sum tree: node 1 is the root, and node n has children 2n and 2n + 1."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = level = leaves + [0] * (width - len(leaves))
    while len(level) > 1:
        level = list(map(sum, batched(level, 2)))
        nodes = level + nodes
    return [0, *nodes]


def _encode_leaves(
    segments: list[str], leaf_size: int, encoder: Encoder
) -> tuple[list, list]:
    """Group segments into leaves of ``leaf_size`` and return their texts and token counts."""
    texts = list(map("".join, batched(segments, leaf_size)))
    return texts, list(map(encoder.count, texts))


class TokenTree:
    """An editable text with a segment tree of its character and token counts."""

    def __init__(self, text: str, chars: list[int], tokens: list[int]):
        if chars[1] != len(text):
            raise ValueError("token_tree was built for another text")
        self.chars, self.tokens = chars, tokens
        offsets = accumulate(chars[len(chars) // 2 :], initial=0)
        self._leaves = [text[start:end] for start, end in pairwise(offsets)]

    def text(self) -> str:
        """Return the current text, including all applied edits."""
        return "".join(self._leaves)

    def _leaf_at(self, offset: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf at ``offset``, clamped to the text."""
        offset = min(max(offset, 0), self.chars[1] - 1)
        node, start = 1, 0
        while node < len(self._leaves):
            node *= 2
            if offset >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - len(self._leaves), start

    def replace(self, start: int, end: int, replacement: str, encoder: Encoder) -> int:
        """Replace a character range and return the number of characters re-encoded.

        The re-encoded region includes the characters on both sides of the range, so its own ends
        are unchanged and remain token boundaries.
        """
        start = min(max(start, 0), self.chars[1])
        end = min(max(end, start), self.chars[1])
        (first, region_start), (last, _) = self._leaf_at(start - 1), self._leaf_at(end)
        old_region = "".join(self._leaves[first : last + 1])
        region = (
            old_region[: start - region_start]
            + replacement
            + old_region[end - region_start :]
        )

        segments = _SEGMENT_PATTERN.findall(region)
        leaf_count = last + 1 - first
        if len(segments) > leaf_count * 4 * LEAF_SEGMENTS:
            self._regrow(
                slice(first, last + 1),
                *_encode_leaves(segments, LEAF_SEGMENTS, encoder),
            )
        else:
            new_leaves = zip(
                *_encode_leaves(segments, len(segments) // leaf_count + 1, encoder),
                strict=True,
            )
            for leaf in range(first, last + 1):
                self._set(leaf, *next(new_leaves, ("", 0)))
        return len(region)

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self._leaves[leaf] = text
        node = len(self._leaves) + leaf
        char_delta = len(text) - self.chars[node]
        token_delta = tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2

    def _regrow(self, leaf_range: slice, texts: list[str], tokens: list[int]) -> None:
        """Replace a range of leaves and rebuild the tree, reusing the other leaves' counts."""
        leaves = list(zip(self._leaves, self.tokens[len(self._leaves) :], strict=True))
        leaves[leaf_range] = zip(texts, tokens, strict=True)
        texts, tokens = map(
            list, zip(*(leaf for leaf in leaves if leaf[0]), strict=True)
        )
        self.chars, self.tokens = _build_sum_tree(
            list(map(len, texts))
        ), _build_sum_tree(tokens)
        self._leaves = texts + [""] * (len(self.chars) // 2 - len(texts))


def _build_token_trees(
    texts: pa.Array, encoder: Encoder
) -> Iterator[dict[str, list[int]]]:
    """Yield the ``token_tree`` for each text."""
    encoded = encoder.encode(texts)
    lengths = pc.utf8_length(encoded.segments.view(pa.large_string()))
    prefix_sums = {
        "chars": np.cumulative_sum(lengths, include_initial=True),
        "tokens": get_bytes_and_offsets(encoded.ids)[1] // ID_TYPE.itemsize,
    }
    for start, stop in pairwise(encoded.text_bounds.tolist()):
        bounds = np.minimum(np.arange(start, stop + LEAF_SEGMENTS, LEAF_SEGMENTS), stop)
        yield {
            name: _build_sum_tree(np.diff(sums[bounds]).tolist())
            for name, sums in prefix_sums.items()
        }


def _edit_document(
    text: str, tree: dict | None, edits: list | None, encoder: Encoder
) -> tuple:
    if tree is None:
        raise ValueError("token_tree is missing; call count_tokens first")
    doc = TokenTree(text, **tree)
    n_tokens_before = tree["tokens"][1]
    reencoded_chars = 0
    for edit in edits or ():
        if edit and edit["start"] is not None:
            reencoded_chars += doc.replace(
                edit["start"], edit["end"] or 0, edit["text"] or "", encoder
            )
    return (
        doc.text(),
        doc.tokens[1],
        (doc.chars, doc.tokens),
        n_tokens_before,
        reencoded_chars,
    )


def count_tokens(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Add ``n_tokens`` and the ``token_tree`` required by `apply_edits`, without a shuffle.

    A null or empty text has no tokens. No special tokens are added.
    """

    def count_chunk(texts: pa.Array) -> Iterator[tuple]:
        return (
            (tree["tokens"][1], tree) for tree in _build_token_trees(texts, encoder)
        )

    return expand_struct(
        docs,
        make_chunked_udf(count_chunk, _COUNTED_SCHEMA, CHUNK_BYTES)(to_valid_text()),
    )


def apply_edits(counted_docs: DataFrame, edits: Column, encoder: Encoder) -> DataFrame:
    """Edit the ``text`` of counted documents and update ``n_tokens`` and ``token_tree``.

    ``edits`` is an array of structs with ``start``, ``end`` (code points, end exclusive) and the
    replacement ``text``. Edits apply sequentially, each to the result of the previous one. Ranges
    are clamped to the text, a null end defaults to the start, and edits with a null start are
    skipped. Null replacement or document text is treated as empty. Also adds ``n_tokens_before``
    and ``reencoded_chars``, the number of characters re-encoded.
    """
    edit_udf = make_row_udf(partial(_edit_document, encoder=encoder), _EDITED_SCHEMA)
    return expand_struct(counted_docs, edit_udf(to_valid_text(), "token_tree", edits))


def count_and_edit(docs: DataFrame, edits: Column, encoder: Encoder) -> DataFrame:
    """Combine `count_tokens` and `apply_edits`, using one Python worker per task instead of two."""

    def count_and_edit_chunk(texts: pa.Array, edit_lists: pa.Array) -> Iterator[tuple]:
        for text, tree, doc_edits in zip(
            texts, _build_token_trees(texts, encoder), edit_lists, strict=True
        ):
            yield _edit_document(text.as_py(), tree, doc_edits.as_py(), encoder)

    return expand_struct(
        docs,
        make_chunked_udf(count_and_edit_chunk, _EDITED_SCHEMA, CHUNK_BYTES)(
            to_valid_text(), edits
        ),
    )


def apply_edit_log(
    counted_docs: DataFrame, edit_log: DataFrame, encoder: Encoder
) -> DataFrame:
    """Run `apply_edits` with a table of ``doc_id``, ``edit_id``, ``start``, ``end`` and ``text``.

    Each document's edits are ordered by ``edit_id``, with ties broken by the remaining columns.
    Edits are not deduplicated. Edits with an unknown or null ``doc_id`` are ignored.
    """
    edits_col = temp_column_name()
    sorted_edits = array_sort(collect_list(struct("edit_id", "start", "end", "text")))
    edits_by_doc = edit_log.groupBy("doc_id").agg(sorted_edits.alias(edits_col))
    joined = counted_docs.join(edits_by_doc, "doc_id", "left")
    return apply_edits(joined, col(edits_col), encoder).drop(edits_col)
