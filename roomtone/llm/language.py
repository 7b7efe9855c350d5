"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one voting among linear SVMs over hashed byte n-grams. Each within-family
SVM is trained on only two languages, so it focuses on the features that separate closely related
languages. Each SVM is trained in a separate task on a bounded sample.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, posexplode, row_number

from roomtone.llm.columns import make_row_udf, to_valid_text, expand_struct
from roomtone.operators.ranges import draw

UNDETERMINED = "und"

# ISO 639-1 codes of common languages by family. Each unlisted language forms its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

ROWS_PER_LANGUAGE = 1000
MIN_SCORE = 0.2

_FEATURE_BITS = 17
_CHUNK_BYTES = 1 << 17

# Each SVM takes 512 KB, so this caps the broadcast model at 512 MB.
_MAX_SVMS = 1024

_COST, _MAX_EPOCHS, _SETTLED = 4.0, 12, 0.05
_EXCERPT_WORDS = (2, 8)

# Translation table that replaces non-letter ASCII bytes with spaces.
_LETTER_BYTES = bytes(
    b if b > 0x7F or chr(b).isalpha() else ord(" ") for b in range(256)
)


def _count_ngrams(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Count 2-, 3- and 4-byte n-grams by hash bucket, except those starting in the last 3 bytes."""
    ngrams = np.ndarray(len(data) - 3, "<u4", data, strides=(1,)).copy()
    ngrams = np.concatenate([ngrams & 0xFFFF, ngrams & 0xFFFFFF, ngrams])
    indices = np.sort(ngrams * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS)
    bounds = np.concatenate(
        [[0], np.flatnonzero(indices[1:] != indices[:-1]) + 1, [len(indices)]]
    )
    return indices.take(bounds[:-1]), bounds[1:] - bounds[:-1]


def _features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the square roots of the hashed n-gram frequencies as a sparse unit vector."""
    data = f" {text.lower()}   ".encode().translate(_LETTER_BYTES)
    indices, counts = _count_ngrams(data[: _CHUNK_BYTES + 3])
    for start in range(_CHUNK_BYTES, len(data) - 3, _CHUNK_BYTES):
        chunk_indices, chunk_counts = _count_ngrams(
            data[start : start + _CHUNK_BYTES + 3]
        )
        totals = np.bincount(
            np.append(indices, chunk_indices), np.append(counts, chunk_counts)
        )
        indices = np.flatnonzero(totals)
        counts = totals[totals > 0]
    return indices.astype(np.int32), np.sqrt(counts / counts.sum(), dtype=np.float32)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _build_training_examples(text: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """Featurize the full text plus two excerpts, so the SVMs also train on short inputs."""
    words = text.split()
    middle = len(words) // 2
    excerpts = (" ".join(words[middle : middle + count]) for count in _EXCERPT_WORDS)
    return [_features(example) for example in (text, *excerpts) if _has_letter(example)]


def _fit_svm(rows: pa.Table) -> pa.Table:
    """Minimise the squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    rows = rows.sort_by([(name, "ascending") for name in ("draw", "pos", "sign")])
    examples = [
        (indices.values.to_numpy(), values.values.to_numpy(), label.as_py())
        for indices, values, label in zip(
            rows["slots"], rows["values"], rows["sign"], strict=True
        )
    ]
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    alphas = [0.0] * len(examples)
    reg_param = 1 / (2 * _COST)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(examples)).tolist():
            indices, values, label = examples[i]
            gradient = (
                label * float(weights.take(indices) @ values)
                - 1
                + reg_param * alphas[i]
            )
            if step := max(-gradient / (1 + reg_param), -alphas[i]):
                alphas[i] += step
                weights[indices] += label * step * values
                max_step = max(max_step, abs(step))
        if max_step < _SETTLED:
            break
    return pa.table({"machine": rows["machine"][:1], "weights": [weights.tobytes()]})


@dataclass(frozen=True)
class _OneVsOneClassifier:
    """Classifier over language groups with one SVM per pair. SVM ids start at ``first``."""

    groups: tuple[tuple[str, ...], ...]
    first: int

    def pairs(self) -> list[tuple[int, tuple[int, int]]]:
        """Return each SVM's id with the indices of its positive and negative groups."""
        return list(enumerate(combinations(range(len(self.groups)), 2), self.first))

    def winner(
        self, weights: np.ndarray, indices: np.ndarray, values: np.ndarray
    ) -> tuple:
        """Return the top-voted group and its minimum margin. Ties go to the larger margin."""
        votes = Counter()
        min_margins = [math.inf] * len(self.groups)
        for svm_id, (positive, negative) in self.pairs():
            margin = float(weights[svm_id].take(indices) @ values)
            votes[positive if margin >= 0 else negative] += 1
            min_margins[positive] = min(min_margins[positive], margin)
            min_margins[negative] = min(min_margins[negative], -margin)
        best = max(
            range(len(self.groups)),
            key=lambda group: (votes[group], min_margins[group]),
        )
        return best, min_margins[best]


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier, a language classifier per family, and a row of weights per SVM."""

    among_families: _OneVsOneClassifier
    within_family: tuple[_OneVsOneClassifier, ...]
    weights: np.ndarray


def _plan_classifiers(
    languages: list[str], families: Mapping[str, tuple[str, ...]]
) -> list[_OneVsOneClassifier]:
    family_by_language = {
        code: members for members in families.values() for code in members
    }
    languages_by_family = defaultdict(list)
    for language in sorted(languages):
        languages_by_family[family_by_language.get(language, language)].append(language)
    classifiers = [
        _OneVsOneClassifier(tuple(map(tuple, languages_by_family.values())), 0)
    ]
    for family in classifiers[0].groups:
        first_id = classifiers[-1].first + len(classifiers[-1].pairs())
        classifiers.append(
            _OneVsOneClassifier(tuple((language,) for language in family), first_id)
        )
    return classifiers


def _sample_per_language(
    labelled: DataFrame, counts: Mapping[str, int], rows_per_language: int
) -> DataFrame:
    """Sample each language, pre-filtering by hash so that few surplus rows are shuffled."""
    fractions = [
        (code, 1.1 * rows_per_language / count) for code, count in counts.items()
    ]
    fractions = labelled.sparkSession.createDataFrame(
        fractions, "lang string, share double"
    )
    sampled = labelled.join(broadcast(fractions), "lang").filter("draw < share")
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return sampled.withColumn("rank", rank).filter(col("rank") <= rows_per_language)


def fit_languages(
    docs: DataFrame,
    families: Mapping[str, tuple[str, ...]] = FAMILIES,
    rows_per_language: int = ROWS_PER_LANGUAGE,
) -> LanguageModel:
    """Train a model on the full ``text`` of at most ``rows_per_language`` rows per ``lang``.

    Rows with a null language or no letters yield no training examples. Sampling uses a hash of
    the id and the text, so the model does not depend on the partitioning.
    """
    labelled = docs.select(
        "lang", to_valid_text().alias("text"), draw("doc_id", "text").alias("draw")
    )
    labelled = labelled.filter(col("lang").isNotNull() & (col("text") != ""))
    counts = dict(labelled.groupBy("lang").count().limit(_MAX_SVMS + 2).collect())
    classifiers = _plan_classifiers(list(counts), families)
    num_svms = classifiers[-1].first + len(classifiers[-1].pairs())
    if num_svms > _MAX_SVMS:
        raise ValueError(
            "too many pairs of languages; group more of them into families"
        )

    labels = [
        (language, svm_id, label)
        for classifier in classifiers
        for svm_id, pair in classifier.pairs()
        for group, label in zip(pair, (1, -1), strict=True)
        for language in classifier.groups[group]
    ]
    labels = docs.sparkSession.createDataFrame(
        labels, "lang string, machine int, sign int"
    )
    examples = make_row_udf(
        _build_training_examples,
        "array<struct<slots: array<int>, values: array<float>>>",
    )("text")
    fitted = (
        _sample_per_language(labelled, counts, rows_per_language)
        .select("lang", "draw", posexplode(examples))
        .join(broadcast(labels), "lang")
        .select("machine", "sign", "draw", "pos", "col.*")
        .repartitionById(max(num_svms, 1), "machine")
        .groupBy("machine")
        .applyInArrow(_fit_svm, "machine int, weights binary")
    )
    weights = np.zeros((num_svms, 1 << _FEATURE_BITS), np.float32)
    for svm_id, weight_bytes in fitted.collect():
        weights[svm_id] = np.frombuffer(weight_bytes, np.float32)
    return LanguageModel(classifiers[0], tuple(classifiers[1:]), weights)


def _prediction(docs: DataFrame, model: LanguageModel) -> Column:
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    family_classifier = model.among_families
    language_classifiers = model.within_family

    def predict(text: str) -> tuple[str, float]:
        if not language_classifiers or not _has_letter(text):
            return UNDETERMINED, 0.0
        features = _features(text)
        family_idx, family_margin = family_classifier.winner(weights.value, *features)
        language_idx, margin = language_classifiers[family_idx].winner(
            weights.value, *features
        )
        confidence = math.tanh(2 * max(min(family_margin, margin), 0.0))
        return family_classifier.groups[family_idx][language_idx], confidence

    return make_row_udf(predict, "struct<lang_pred: string, score: double>")(
        to_valid_text()
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, predicted from the full ``text`` only, without a shuffle.

    The score ranges from 0 to 1 and increases with the predicted language's minimum margin. Ties
    are broken by language code. Returns ``und`` with score 0 if the text is null or has no
    letters, or if the model is empty.
    """
    return expand_struct(docs, _prediction(docs, model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose `identify_languages` score exceeds ``min_score``, unchanged."""
    return docs.filter(_prediction(docs, model)["score"] > min_score)
