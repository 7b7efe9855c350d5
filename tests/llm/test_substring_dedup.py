"""Tests for external suffix sorting and substring deduplication against brute-force references."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest

from roomtone.llm import queries
from roomtone.llm.induced_sort import sort_suffixes
from roomtone.llm.shard_repeats import Span, find_shard_repeats, iter_shards
from roomtone.llm.spill import BandQueue, Workspace
from roomtone.llm.stretches import SpanSplitter
from roomtone.llm.substring_dedup import SortConfig, remove_duplicate_substrings
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    sample_table,
)
from tests.support import assert_same_rows, rows


def brute_force(data: list[tuple], window: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in data]

    def hash_windows(text):
        return (
            hash(text[offset : offset + window])
            for offset in range(len(text) - window + 1)
        )

    counts = Counter(
        window_hash for _, text in texts for window_hash in hash_windows(text)
    )
    results = []
    for doc_id, text in texts:
        duplicate_mask = np.zeros(len(text), bool)
        for offset, window_hash in enumerate(hash_windows(text)):
            if counts[window_hash] > 1:
                duplicate_mask[offset : offset + window] = True
        runs = re.finditer(b"\x01+", duplicate_mask.tobytes())
        spans = [{"start": run.start(), "end": run.end()} for run in runs]
        results.append(
            (doc_id, spans, np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes())
        )
    return results


@pytest.mark.parametrize("block", [2, 7, 64, 1000])
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path, block):
    rng = random.Random(block)
    workspace = Workspace(None if block == 7 else str(tmp_path), block)
    fibonacci = [[1], [1, 2]]
    while len(fibonacci[-1]) < 200:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [[], [1] * 40, list(range(1, 21)), list(range(20, 0, -1)), fibonacci[-1]]
    for alphabet_size in (2, 3, 20):
        noise = rng.choices(range(1, alphabet_size + 1), k=120)
        runs = [symbol for symbol in noise[:40] for _ in range(rng.randint(1, 6))]
        texts += [noise, noise + noise[30:], noise[:7] * 20 + noise[:30], runs]

    for text in ([*text, 0] for text in texts):
        result = sort_suffixes(np.array(text, np.uint16), 21, workspace)
        suffix_array = sorted(
            range(len(text)), key=lambda offset, text=text: text[offset:]
        )
        lcp = [
            len(commonprefix([text[a:], text[b:]])) for a, b in pairwise(suffix_array)
        ]
        assert (result.positions.tolist(), result.shared.tolist()) == (
            suffix_array,
            [0, *lcp, 0],
        )


def test_suffix_sort_uses_less_memory_than_output_and_removes_spill_files(tmp_path):
    data = (prose(1, 60_000) + LONG_TEXT * 2).encode() + b"\0"
    tracemalloc.start()
    result = sort_suffixes(
        np.frombuffer(data, np.uint8), 256, Workspace(str(tmp_path), 8192)
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert peak < result.positions.nbytes + result.shared.nbytes and not list(
        tmp_path.iterdir()
    )
    for rank in random.Random(1).sample(range(1, len(data)), 500):
        left, right, lcp = *result.positions[rank - 1 : rank + 1], result.shared[rank]
        assert data[left : left + lcp] == data[right : right + lcp]
        assert data[left + lcp] < data[right + lcp]


def test_shard_search_uses_less_memory_than_input(tmp_path):
    num_spans = 4000
    span_size = 750
    passage = prose(1, 200).encode()[:400]

    def make_span(span_id: int) -> Span:
        text = random.Random(span_id).randbytes(span_size)
        injected = {
            7: passage.ljust(span_size, b"x"),
            num_spans - 1: passage.rjust(span_size, b"x"),
        }
        return Span(span_id.to_bytes(16), 0, 1, injected.get(span_id, text))

    tracemalloc.start()
    matches = list(
        find_shard_repeats(
            map(make_span, range(num_spans)), 400, Workspace(str(tmp_path), 4096)
        )
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    ranges = [
        (int.from_bytes(match["key"]), match["start"], match["end"])
        for match in matches
    ]
    assert ranges == [(7, 0, 400), (num_spans - 1, span_size - 400, span_size)]
    assert peak < num_spans * span_size and not list(tmp_path.iterdir())


def test_shards_split_only_at_anchor_boundaries():
    spans = (Span(b"", anchor, 1, b"12345") for anchor in (1, 2, 2, 2, 3, 4, 5))
    anchors = [[span.anchor for span in shard] for shard in iter_shards(spans, 10)]
    assert anchors == [[1, 2, 2, 2], [3, 4], [5]]


def test_queue_order_is_stable_when_spilling_to_disk(tmp_path):
    rng, pushed = random.Random(1), []
    with BandQueue(
        np.array([0, 5, 6, 9]), 2, np.int32, Workspace(str(tmp_path), 2)
    ) as queue:
        for batch_id in range(40):
            keys = sorted(rng.sample(range(9), 3))
            queue.push(np.array(keys), np.full(3, batch_id))
            pushed += [[key, batch_id] for key in keys]
        popped = np.concatenate([tuples for tuples, _ in queue.drain()], axis=1)
    assert popped.T.tolist() == sorted(pushed)


def test_each_window_belongs_to_exactly_one_span():
    texts = [
        b"short",
        LONG_TEXT.encode(),
        b"",
        b"a" * 70_000,
        prose(1, 80).encode(),
        b"end",
    ]
    ends = np.cumsum([len(text) for text in texts])
    window_counts = Counter()
    for batch in SpanSplitter(400, 134).cut(
        np.frombuffer(b"".join(texts), np.uint8), ends
    ):
        for start, end in zip(batch.starts, batch.ends, strict=True):
            assert 400 <= end - start < 800
            window_counts.update(range(start, end - 399))
    assert window_counts == Counter(
        offset for a, b in pairwise([0, *ends]) for offset in range(a, b - 399)
    )


def test_handles_edge_cases_and_duplicates_at_and_below_window_size(spark):
    passage = prose(3, 200).encode("ascii", "ignore").decode()
    data = [
        *EDGE_CASE_DOCUMENTS,
        (1, f"1{passage[:400]}1"),
        (2, f"2{passage[:400]}2{passage[500:899]}2"),
        (3, f"3{passage[500:899]}3"),
        (4, LONG_TEXT[55_000:70_000]),
        (5, "xyz" * 134 + "x"),
        (6, "uvw" * 134),
    ]
    docs_df = documents(spark, data)
    deduped_df = remove_duplicate_substrings(docs_df)
    expected = brute_force(data, 400)

    assert deduped_df.columns == docs_df.columns
    assert_same_rows(rows(deduped_df, "doc_id", "spans", "kept"), expected)
    assert [len(kept_bytes) for *_, kept_bytes in expected[-6:]] == [
        2,
        402,
        401,
        0,
        0,
        402,
    ]


def test_skewed_anchors_and_small_shards_match_brute_force(spark):
    rng = random.Random(4)
    data = [
        (doc_id, "".join(rng.choices("aab", k=rng.randint(0, 150))))
        for doc_id in range(60)
    ]
    deduped_df = remove_duplicate_substrings(
        documents(spark, data), 20, SortConfig(shard_bytes=50, block=32)
    )
    assert_same_rows(rows(deduped_df, "doc_id", "spans", "kept"), brute_force(data, 20))


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_duplicate_substrings(documents(spark, []))) == []


def test_query_matches_brute_force(spark, data_dir):
    expected = []
    data = sample_table(data_dir, "documents", "doc_id", "text")
    for doc_id, spans, kept_bytes in brute_force(data, 400):
        num_removed = sum(span["end"] - span["start"] for span in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, len(kept_bytes) + num_removed, num_removed, len(spans), digest)
        )
    assert_same_rows(rows(queries.repeated_passages(spark, data_dir)), expected)
