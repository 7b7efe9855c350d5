"""Tests for lexicon-based and plugin sentiment scoring. All messages are synthetic."""

import sys
from fractions import Fraction
from types import SimpleNamespace

import pytest
import regex
from pyspark import cloudpickle

from roomtone.functions.lookup import TooLargeToInlineError
from roomtone.operators.lexicon import Lexicon
from roomtone.operators.plugins import TextBlobScorer, with_plugin_score
from roomtone.operators.sentiment import with_score
from roomtone.sources import schemas
from roomtone.sources.tables import read_table
from tests.samples import WORDS, EdgeCaseChatData
from tests.support import to_float32, make_df, get_physical_plan, rows

EXPECTED_SCORES = {
    "scum": -1.0,
    "no best": -0.5,
    "not very good": -0.455,
    "loser trash": -0.4,
    "very not good": -0.35,
    "slightly bad": -0.35,
    "good idiot": -0.05,
    "good bad": 0.0,
    "hello": 0.0,
    "": 0.0,
    "not very": 0.0,
    "thanks idiot best": 0.4 / 3,
    "not so bad": 0.385,
    "best best idiot": 0.4,
    "don't hate": 0.4,
    "not... SCUM": 0.5,
    "never mind good": 0.7,
    "not very very good": 0.91,
    "very best": 1.0,
}


def score_texts(spark, texts, lexicon) -> dict:
    messages = make_df(spark, [(text,) for text in texts], "message string")
    scored = rows(with_score(messages, lexicon))
    assert len(scored) == len(texts)
    return dict(scored)


def exact_score(text: str) -> float:
    word_lookup = {word: (kind, Fraction(weight, 1000)) for word, kind, weight in WORDS}
    polarities, multiplier, negated = [], None, False
    for token in regex.findall(r"[\p{L}']+", text.lower()):
        kind, weight = word_lookup.get(token, (None, None))
        if kind == "polarity":
            polarity = max(-1, min(1, weight * (multiplier or 1)))
            polarities.append(Fraction(-polarity, 2) if negated else polarity)
        negated = kind == "negator" or (
            kind == "intensifier" and negated and multiplier is None
        )
        multiplier = weight if kind == "intensifier" else None
    return to_float32(sum(polarities) / len(polarities)) if polarities else 0.0


def test_scores_match_hand_computed_values(spark, lexicon):
    expected = {text: to_float32(score) for text, score in EXPECTED_SCORES.items()} | {
        None: None
    }
    assert score_texts(spark, expected, lexicon) == expected


def test_scores_match_exact_arithmetic_on_random_texts(spark, lexicon):
    generator = EdgeCaseChatData(seed=3)
    texts = [text for _ in range(2000) if (text := generator.text()) is not None]
    assert score_texts(spark, texts, lexicon) == {
        text: exact_score(text) for text in texts
    }


def test_long_text_is_scored_without_truncation(spark, lexicon):
    text = "filler " * 50_000 + "not good"
    assert score_texts(spark, [text], lexicon) == {text: to_float32(-0.35)}


def test_large_intensifier_saturates_without_overflow(spark):
    word_rows = [("so", "intensifier", 2**63 - 1), ("meh", "polarity", -1)]
    lexicon = Lexicon(make_df(spark, word_rows, schemas.MOOD_WORDS))
    assert score_texts(spark, ["so meh"], lexicon) == {"so meh": -1.0}


def test_lexicon_rejects_word_list_over_size_limit(words):
    with pytest.raises(TooLargeToInlineError, match="over 3 entries"):
        Lexicon(words, max_words=3)


def test_scoring_avoids_shuffles_and_python_udfs(spark, data_dir, lexicon):
    plan = get_physical_plan(
        with_score(read_table(spark, data_dir, "chat_posts"), lexicon)
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_fingerprint_depends_on_content_not_row_order(spark, lexicon):
    def compute_fingerprint(word_rows):
        return Lexicon(make_df(spark, word_rows, schemas.MOOD_WORDS)).fingerprint()

    assert compute_fingerprint(WORDS[::-1]) == lexicon.fingerprint()
    assert (
        compute_fingerprint([("scum", "polarity", -999), *WORDS[1:]])
        != lexicon.fingerprint()
    )


def test_plugin_failures_are_isolated_per_row(spark):
    def scorer(text):
        return {"half": 0.5, "whole": 1, "none": None, "word": "high"}[text]

    texts = [("half",), ("whole",), ("none",), ("word",), ("unknown",), (None,)]
    scored = rows(with_plugin_score(make_df(spark, texts, "message string"), scorer))
    assert {text: outcome for text, *outcome in scored} == {
        "half": [0.5, "ok"],
        "whole": [1.0, "ok"],
        "none": [None, "failed"],
        "word": [None, "failed"],
        "unknown": [None, "failed"],
        None: [None, "no_message"],
    }


def test_textblob_scorer_reloads_analyzer_when_unpickled(monkeypatch):
    # Stub the optional textblob dependency.
    analyzer = SimpleNamespace(
        analyze=lambda text: SimpleNamespace(polarity=len(text) / 10)
    )
    stub_module = SimpleNamespace(PatternAnalyzer=lambda: analyzer)
    monkeypatch.setitem(sys.modules, "textblob.sentiments", stub_module)
    pickled_scorer = cloudpickle.dumps(TextBlobScorer())
    assert cloudpickle.loads(pickled_scorer)("abc") == 0.3

    monkeypatch.setitem(sys.modules, "textblob.sentiments", None)
    with pytest.raises(ImportError):
        cloudpickle.loads(pickled_scorer)
