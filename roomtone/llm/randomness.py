"""Distinguish random strings from ordinary identifiers using two character-level Markov models.

Each model gives the probability of a character given the previous two. Their log-likelihood ratio,
in bits, scores how likely a string is to be randomly generated. Unlike entropy, this score does not
mistake a long word with many distinct letters for a random string.
"""

import random
import re
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    xxhash64,
)

from roomtone.llm.columns import make_row_udf, to_valid_text
from roomtone.operators.ranges import bounded_sample

SAMPLE_DOCUMENTS = 1000

# Characters used in keys and identifiers. All others map to the same state as the leading padding.
CHARACTERS = string.ascii_letters + string.digits + "+/_-"
_NUM_STATES = len(CHARACTERS) + 1
_BYTE_TO_STATE = np.array([CHARACTERS.find(chr(byte)) + 1 for byte in range(256)])

# Number of observations at which a context gets the same weight as its lower-order prior.
_PRIOR_PSEUDOCOUNT = 40

# Alphabets commonly used to encode keys.
_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)

# Words that are common in identifiers, paths and licence notices but may be rare in a corpus.
_CODE_WORDS = """abstract access account adapter address apache application argument array async
    attribute author base block buffer build byte cache callback change check child class client
    close column command common config connection content context control copyright count create
    current data debug decode default delete directory display document download element empty
    enable encoding error event example exception execute export factory field file filter format
    from function generate get global group handler header http identifier image import index
    input instance interface invalid item job json key length library license limit line list load
    local lookup manager map max message method missing module name network next node number object
    option output package page parse path policy process project property public query queue read
    register remove request resource response result return schema server service session set size
    socket source stream string support system table task test thread timeout type unknown update
    user util value version view warning width window with work wrapper write zero""".split()

_PLAIN_WORD_PATTERN = re.compile(r"\b[A-Za-z][a-z]{1,19}\b")
_SAMPLES_PER_DOCUMENT = 20
_MIN_SAMPLE_DOCUMENTS = 200


def _encode_states(text: str) -> np.ndarray:
    return _BYTE_TO_STATE[np.frombuffer(text.encode("ascii", "replace"), np.uint8)]


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary, in bits) of each trigram's last character."""

    ratios: np.ndarray

    def evidence(self, value: str, min_length: int) -> float:
        """Return the maximum log-likelihood ratio over substrings of at least ``min_length``.

        Scoring substrings prevents an adjacent name or path from diluting a key's score.
        """
        states = _encode_states(f"  {value}")
        log_ratios = self.ratios[states[:-2], states[1:-1], states[2:]]
        prefix_sums = np.cumulative_sum(
            log_ratios, dtype=np.float64, include_initial=True
        )
        scores = (
            prefix_sums[min_length:] - np.minimum.accumulate(prefix_sums)[:-min_length]
        )
        return float(scores.max(initial=-np.inf))


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    """Return conditional log2 probabilities, smoothed towards the lower-order n-gram models."""
    probs = np.full(_NUM_STATES, 1 / _NUM_STATES)
    for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        context_totals = ngram_counts.sum(axis=-1, keepdims=True) + _PRIOR_PSEUDOCOUNT
        probs = (ngram_counts + _PRIOR_PSEUDOCOUNT * probs) / context_totals
    return np.log2(probs)


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models from the ``value`` and ``is_random`` columns.

    Rows containing a null are skipped. With no samples, the models are identical and all ratios
    are zero. At most 2 * 67^3 counts are collected to the driver, regardless of input size.
    """
    normalized = regexp_replace("value", f"[^{CHARACTERS}]", " ")
    trigrams = regexp_extract_all(concat(lit("  "), normalized), lit("(?=(...))"))
    labelled = samples.filter(col("is_random").isNotNull())
    observed = labelled.select("is_random", explode(trigrams).alias("gram"))
    observed = observed.groupBy("is_random", "gram").count().toArrow()

    counts = np.zeros((2, _NUM_STATES, _NUM_STATES, _NUM_STATES))
    states = _encode_states("".join(observed["gram"].to_pylist())).reshape(-1, 3)
    counts[observed["is_random"].to_numpy().astype(int), *states.T] = observed[
        "count"
    ].to_numpy()
    return RandomnessModel(
        (_smoothed_log_probs(counts[1]) - _smoothed_log_probs(counts[0])).astype(
            np.float32
        )
    )


def _generate_identifier(words: list[str], rng: random.Random) -> str:
    """Generate an identifier from words and occasional numbers, in a common naming style."""
    apply_case = rng.choice(
        (str.lower, str.lower, str.capitalize, str.capitalize, str.upper)
    )
    parts = [apply_case(word) for word in rng.choices(words, k=rng.randint(2, 6))]
    if rng.random() < 0.2:
        parts.insert(0, "".join(word[0] for word in rng.choices(words, k=3)).upper())
    while rng.random() < 0.25:
        number = rng.randrange(10 ** rng.choice((1, 2, 2, 4, 8, 16)))
        parts.insert(rng.randint(0, len(parts)), str(number))
    return rng.choice(("", "", "_", "_", "-", "/")).join(parts)


def _generate_filler(rng: random.Random) -> str:
    """Generate a separator or placeholder from one character or two table-border characters."""
    alphabet = rng.choice([rng.choices(CHARACTERS), rng.choices("+/_-", k=2)])
    return "".join(rng.choices(alphabet, k=rng.randint(8, 30)))


def _generate_labelled_strings(text: str, seed: int) -> list[tuple[str, bool]]:
    rng = random.Random(seed)
    samples = [
        (_generate_filler(rng), False) for _ in range(_SAMPLES_PER_DOCUMENT // 4)
    ]
    vocabularies = (_PLAIN_WORD_PATTERN.findall(text) or _CODE_WORDS, _CODE_WORDS)
    for _ in range(_SAMPLES_PER_DOCUMENT):
        key = rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.randint(20, 48))
        samples += [
            (_generate_identifier(rng.choice(vocabularies), rng), False),
            ("".join(key), True),
        ]
    return samples


def generate_labelled_samples(
    docs: DataFrame, max_documents: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate synthetic training samples for `fit_randomness_model` from an unlabelled corpus.

    Ordinary identifiers are built from the words of at most ``max_documents`` full texts and from
    common programming terms. An equal number of random strings is drawn from common key alphabets.
    The programming terms are enough for a usable model even if the corpus is empty.
    """
    texts = docs.select(
        to_valid_text().alias("text"), xxhash64("doc_id", "text").alias("seed")
    )
    sampled_texts = bounded_sample(texts, max_documents, docs.count(), ["seed"])
    empty_texts = docs.sparkSession.range(
        _MIN_SAMPLE_DOCUMENTS, numPartitions=1
    ).select(lit(""), "id")
    samples_udf = make_row_udf(
        _generate_labelled_strings, "array<struct<value: string, is_random: boolean>>"
    )
    return sampled_texts.union(empty_texts).select(inline(samples_udf("text", "seed")))
