"""Test decontamination against a brute-force n-gram search, using synthetic benchmark items."""

import random
import re

import pytest

from roomtone.llm import queries
from roomtone.llm.decontamination import drop_contaminated, find_contamination
from roomtone.llm.winnowing import Words
from tests.llm.support import LONG_TEXT, EDGE_CASE_DOCUMENTS, documents, prose
from tests.support import assert_matches_sql, assert_same_rows, make_df, rows


def benchmark(spark, items):
    return make_df(spark, items, "item_id bigint, text string")


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(data: list[tuple], items: list[tuple], window: int) -> list[tuple]:
    ngram_index: dict[tuple, set] = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window, 0) + bool(words)):
            ngram_index.setdefault(words[start : start + window], set()).add(item_id)
    results = []
    for doc_id, text in data:
        words, hits, matched_ids = tokenize(text), set(), set()
        for width in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(words[start : start + width]):
                    hits.update(range(start, start + width))
                    matched_ids |= item_ids - {None}
        starts, ends = (
            sorted(pos for pos in hits if pos + step not in hits) for step in (-1, 1)
        )
        spans = [{"start": a, "end": b + 1} for a, b in zip(starts, ends, strict=True)]
        results.append((doc_id, len(words), len(hits), spans, sorted(matched_ids)))
    return results


@pytest.mark.parametrize("window", [10, 4])
def test_finds_all_shared_ngrams_with_small_vocabulary(spark, window):
    rng = random.Random(window)
    # The last two words have the same length, prefix and suffix, so their hashes collide.
    vocabulary = ["a", "A,", "samestart1sameending", "samestart2sameending"]

    def generate_texts(count, max_words):
        lengths = [rng.randint(window - 3, max_words) for _ in range(count)]
        return list(
            enumerate(" ".join(rng.choices(vocabulary, k=length)) for length in lengths)
        )

    data = generate_texts(150, 60)
    items = generate_texts(25, 18)
    result = find_contamination(documents(spark, data), benchmark(spark, items), window)
    assert_same_rows(rows(result), brute_force(data, items, window))


def test_handles_edge_case_documents_and_benchmark_items(spark):
    words = prose(5, 10).split()
    items = [
        (1, " ".join(words)),
        (1, " ".join(words)),
        (2, LONG_TEXT[-200:]),
        (3, "LA"),
        (4, None),
        (5, "?!"),
        (None, prose(901, 30)),
        (6, prose(903, 12)),
    ]
    near_misses = [
        (1, " ".join(words[:9])),
        (2, " ".join(words[:5])),
        (3, " ".join(words[5:])),
    ]
    data = [*EDGE_CASE_DOCUMENTS, *near_misses, (4, f"x {', '.join(words)}! y")]
    docs = documents(spark, data)
    expected = brute_force(data, items, 10)
    assert_same_rows(rows(find_contamination(docs, benchmark(spark, items))), expected)

    clean_df = drop_contaminated(docs, benchmark(spark, items))
    expected_clean = [
        row for row, result in zip(data, expected, strict=True) if not result[2]
    ]
    assert clean_df.columns == docs.columns and len(expected_clean) == len(data) - 5
    assert_same_rows(rows(clean_df, "doc_id", "text"), expected_clean)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        rows(find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])))
        == []
    )
    result = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert rows(result) == [(1, 2, 0, [], [])]


def test_winnowing_keeps_about_a_third_of_ngrams():
    selected_ngrams, _ = Words([LONG_TEXT.encode()]).winnow(10)
    assert 0.3 < len(selected_ngrams) / 30_000 < 0.37


def test_benchmark_overlap_matches_reference_sql(spark, data_dir):
    result = queries.benchmark_overlap(spark, data_dir)
    assert_matches_sql(result, data_dir, queries.BENCHMARK_OVERLAP_SQL)
