"""Tests for sequence packing, using an exact round trip against the reference tokenizer."""

import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from roomtone.llm import queries
from roomtone.llm.packing import (
    assemble_sequences,
    place_pieces,
    shortest_pack_first,
    tokenize_into_pieces,
)
from roomtone.llm.tokens import Encoder, pack_ids, tokenizer_path
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, prose, sample_table
from tests.support import rows


@pytest.fixture(scope="module")
def encoder(spark) -> Encoder:
    return Encoder(spark, tokenizer_path(queries.TOKENIZER_FILE))


def plain_ids(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))
    encoded = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encoded]


def sequence_lengths(placements: list[tuple]) -> list[int]:
    """Return each sequence's length, asserting that its pieces are contiguous from offset 0."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    assert list(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@pytest.mark.parametrize("seed", range(20))
def test_patterns_match_length_histogram(seed):
    rng = random.Random(seed)
    histogram = {
        rng.randint(1, 64): rng.choice([1, 7, 10**12]) for _ in range(seed * 4)
    }
    patterns = shortest_pack_first(histogram, 64)
    packed_counts = Counter()
    for pattern in patterns:
        assert (
            pattern.used
            == sum(length * repeats for length, repeats in pattern.runs)
            <= 64
        )
        packed_counts.update(
            {length: repeats * pattern.sequences for length, repeats in pattern.runs}
        )
    assert packed_counts == histogram and len(patterns) <= 3 * len(histogram)


def test_selects_shortest_pack_with_enough_capacity():
    patterns = shortest_pack_first({7: 1, 5: 1, 3: 1}, capacity=10)
    assert {pattern.runs for pattern in patterns} == {((7, 1),), ((5, 1), (3, 1))}
    with pytest.raises(ValueError, match="from 1 to 10"):
        shortest_pack_first({11: 1}, capacity=10)


def test_edge_case_documents_round_trip_through_packing(spark, encoder):
    data = [*EDGE_CASE_DOCUMENTS, *[(doc_id, prose(1, 9)) for doc_id in range(300)]]
    placements_df = place_pieces(
        tokenize_into_pieces(documents(spark, data), encoder, 2, 128), 128
    )
    sequences = dict(
        rows(assemble_sequences(placements_df, 128, pad_id=7), "sequence_id", "ids")
    )

    pieces = rows(
        placements_df,
        "doc_id",
        "start",
        "doc_tokens",
        "sequence_id",
        "offset",
        "length",
    )
    actual = Counter(
        (*piece, sequences[sequence_id][4 * offset : 4 * (offset + length)])
        for *piece, sequence_id, offset, length in pieces
    )
    assert actual == Counter(
        (doc_id, start, len(ids), pack_ids(ids[start : start + 128]))
        for (doc_id, _), ids in zip(
            data, plain_ids([text for _, text in data]), strict=True
        )
        for start in range(0, len(ids), 128)
    )
    for sequence_id, length in enumerate(
        sequence_lengths([piece[3:] for piece in pieces])
    ):
        assert struct.unpack("<128I", sequences[sequence_id])[length:] == (7,) * (
            128 - length
        )


def test_query_packs_efficiently_with_correct_checksums(spark, data_dir):
    data = sample_table(data_dir, "documents", "doc_id", "text")
    token_ids = dict(
        zip(dict(data), plain_ids([text for _, text in data]), strict=True)
    )
    pieces = rows(queries.packed_sequences(spark, data_dir))

    for doc_id, start, length, checksum, doc_tokens, _, _ in pieces:
        assert checksum == zlib.crc32(
            pack_ids(token_ids[doc_id][start : start + length])
        )
        assert doc_tokens == len(token_ids[doc_id])
    lengths = sequence_lengths([(*piece[5:], piece[2]) for piece in pieces])
    assert max(lengths) <= 4096
    assert (
        sum(lengths) == sum(map(len, token_ids.values())) > 0.99 * 4096 * len(lengths)
    )


def test_empty_input_returns_no_sequences(spark, encoder):
    placements_df = place_pieces(
        tokenize_into_pieces(documents(spark, []), encoder, 2, 8), 8
    )
    assert rows(assemble_sequences(placements_df, 8, pad_id=0)) == []
