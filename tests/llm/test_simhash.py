"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from roomtone.llm import queries
from roomtone.llm.simhash import (
    find_similarity_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, prose, sample_table
from tests.support import assert_same_rows, make_df, rows

ALL_BITS = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    bits = [2 * column.count("1") > len(hashes) for column in zip(*hashes, strict=True)]
    return sum(bit << position for position, bit in enumerate(reversed(bits)))


def groups(nodes: set[int], is_adjacent) -> dict[int, frozenset]:
    components, unvisited = {}, set(nodes)
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbours = {other for other in unvisited if is_adjacent(member, other)}
            unvisited -= neighbours
            members += neighbours
        components |= dict.fromkeys(members, frozenset(members))
    return components


def within_hamming_distance(radius: int):
    return lambda a, b: ((a ^ b) & ALL_BITS).bit_count() <= radius


def brute_force(data: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in data]
    components = groups(
        {value for _, value in fingerprints}, within_hamming_distance(2)
    )
    canonical_ids = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        canonical_ids.setdefault(components[value], doc_id)
    return [
        (doc_id, value, canonical_ids.get(components[value]))
        for doc_id, value in fingerprints
    ]


@pytest.mark.parametrize(("radius", "tile_rows"), [(2, 1024), (2, 3), (3, 40), (0, 40)])
def test_tiled_search_matches_pairwise_connected_components(spark, radius, tile_rows):
    rng, fingerprints = random.Random(radius), {0, 3, ALL_BITS, ALL_BITS >> 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(10):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.add(value)
    fingerprints |= {0xABCDEF << 30 | low_bits for low_bits in range(128)}
    fingerprints = {value - (value >> 63 << 64) for value in fingerprints}

    fingerprints_df = make_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = set(
        map(
            frozenset,
            rows(
                find_similarity_edges(
                    fingerprints_df, len(fingerprints), radius, tile_rows
                )
            ),
        )
    )
    assert groups(fingerprints, lambda a, b: {a, b} in edges) == groups(
        fingerprints, within_hamming_distance(radius)
    )


def test_handles_edge_cases_exact_duplicates_and_near_duplicates(spark):
    near_duplicates = [
        (doc_id, f"{prose(7, 2000)} {doc_id}") for doc_id in range(100, 130)
    ]
    duplicates = [(doc_id, "The SAME  text") for doc_id in range(50, 90)]
    data = [
        *EDGE_CASE_DOCUMENTS,
        *near_duplicates,
        *duplicates,
        (91, "the same\ntext"),
        (92, "É"),
        (93, "é"),
    ]
    docs_df = documents(spark, data)
    expected = brute_force(data)

    actual = rows(find_near_duplicate_groups(docs_df))
    assert_same_rows(
        [(i, value & ALL_BITS, canonical_id) for i, value, canonical_id in actual],
        expected,
    )

    deduped_df = drop_near_duplicates(docs_df)
    canonical_rows = {
        row
        for row, (i, _, canonical_id) in zip(data, expected, strict=True)
        if i == canonical_id
    }
    assert deduped_df.columns == docs_df.columns and len(canonical_rows) < 20
    assert_same_rows(rows(deduped_df, "doc_id", "text"), list(canonical_rows))


def test_empty_input_returns_no_groups(spark):
    assert rows(find_near_duplicate_groups(documents(spark, []))) == []


def test_query_matches_brute_force(spark, data_dir):
    expected = brute_force(sample_table(data_dir, "documents", "doc_id", "text"))
    expected_hex = [
        (doc_id, f"{value:016x}", canonical_id)
        for doc_id, value, canonical_id in expected
    ]
    assert_same_rows(rows(queries.near_duplicates(spark, data_dir)), expected_hex)
