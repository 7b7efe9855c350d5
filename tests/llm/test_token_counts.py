"""Tests for incremental token counts against a full re-encoding of each edited text."""

import random

import pytest
from pyspark.sql.functions import expr
from tokenizers import Tokenizer, pre_tokenizers

from roomtone.llm.token_counts import (
    TokenTree,
    apply_edit_log,
    apply_edits,
    count_and_edit,
    count_tokens,
)
from roomtone.llm.tokens import Encoder, tokenizer_path
from tests.llm.support import LONG_TEXT, EDGE_CASE_DOCUMENTS, documents, prose
from tests.support import assert_same_rows, make_df, get_physical_plan, rows

EDIT_LOG_SCHEMA = "doc_id bigint, edit_id bigint, start bigint, end bigint, text string"
FRAGMENTS = [
    "",
    "  ",
    "\n\n",
    "'ll",
    "12",
    "...",
    *" 's,é😀İ\x1f\xa0\u0301\u2003\u2028",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def counting(spark, request):
    """Return an encoder and a function that counts tokens with the reference tokenizer."""
    path = tokenizer_path(request.param)
    tokenizer = Tokenizer.from_file(path)
    return Encoder(spark, path), lambda text: len(
        tokenizer.encode(text, add_special_tokens=False)
    )


def test_token_count_is_exact_after_each_random_edit(counting):
    encoder, reference_count = counting
    rng = random.Random(1)
    text = ""
    tree = TokenTree("", [0, 0], [0, 0])
    for step in range(1200):
        start = rng.randint(0, len(text))
        end = start + rng.choice([0, 0, 0, 1, 2, 5, 30]) + 900 * (step % 97 == 0)
        inserted = (
            prose(step, 150) if step % 90 == 0 else "".join(rng.choices(FRAGMENTS, k=2))
        )
        text = text[:start] + inserted + text[end:]
        tree.replace(start, end, inserted, encoder)
        assert (tree.text(), tree.tokens[1]) == (text, reference_count(text))
        if step % 50 == 0:
            tree = TokenTree(text, tree.chars, tree.tokens)


def test_applies_edge_case_edit_log_to_stored_trees(spark, tmp_path, counting):
    encoder, reference_count = counting
    count_tokens(documents(spark, EDGE_CASE_DOCUMENTS), encoder).write.parquet(
        f"{tmp_path}/counted"
    )
    stored_df = spark.read.parquet(f"{tmp_path}/counted")
    initial_counts = [
        (doc_id, reference_count(text or "")) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(rows(stored_df, "doc_id", "n_tokens"), initial_counts)

    edit_log = [
        (9001, 2, 3, None, " more"),
        (9001, 1, 99, 99, "new"),
        (9002, 1, None, 1, "skipped"),
        (9003, 1, 0, 0, "b"),
        (9003, 1, 0, 0, "a"),
        (9004, 1, -5, 10**9, None),
        (9006, 1, 5000, 5001, "x"),
        (None, 1, 0, 0, "nobody's"),
        (77, 1, 0, 0, "unknown"),
    ]
    edited_df = apply_edit_log(
        stored_df, make_df(spark, edit_log, EDIT_LOG_SCHEMA), encoder
    )
    edited_texts = {9001: "new more", 9003: "ba \t\n", 9004: ""}
    edited_texts[9006] = f"{LONG_TEXT[:5000]}x{LONG_TEXT[5001:]}"
    expected = [
        (doc_id, edited_texts.get(doc_id, text or ""))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    actual = rows(edited_df, "doc_id", "text", "n_tokens", "key", "reencoded_chars")
    assert_same_rows(
        [row[:4] for row in actual],
        [(*row, reference_count(row[1]), "extra") for row in expected],
    )
    assert [row[4] < 300 for row in actual if row[0] == 9006] == [True]


@pytest.mark.parametrize("data", [EDGE_CASE_DOCUMENTS, []])
def test_separate_steps_avoid_shuffle_and_match_count_and_edit(spark, counting, data):
    encoder, _ = counting
    docs_df = make_df(spark, data, "doc_id bigint, text string")
    edits = expr(
        "if(doc_id % 2 = 0, array(struct(1 start, 3 `end`, ' x' text), NULL), NULL)"
    )
    edited_df = apply_edits(count_tokens(docs_df, encoder), edits, encoder)
    assert "Exchange" not in get_physical_plan(edited_df)
    assert rows(edited_df) == rows(count_and_edit(docs_df, edits, encoder))


def test_token_tree_rejects_mismatched_text():
    with pytest.raises(ValueError, match="another text"):
        TokenTree("longer", [0, 3], [0, 1])


def test_rejects_tokenizer_that_does_not_split_at_word_ends(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(f"{tmp_path}/prefixing.json")
    with pytest.raises(ValueError, match="ends of words"):
        Encoder(spark, f"{tmp_path}/prefixing.json")
