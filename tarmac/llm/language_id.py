"""Hierarchical language identification with linear support vector machines (SVMs) on character n-grams.

One-vs-rest SVMs select the language family. Within that family, one-vs-one SVMs vote on the language, each
trained only to distinguish one pair of related languages.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.model_files import load_arrays, save_arrays
from tarmac.llm.relations import unique_column_name
from tarmac.llm.sampling import SampleBounds
from tarmac.llm.slabs import (
    to_code_points,
    normalise_code_points,
    iter_batches,
    map_batches,
    iter_overlapping_chunks,
    pad_texts,
    find_run_starts,
)
from tarmac.llm.svm import LinearSvm, SparseRows, train_svm

UNDETERMINED = "und"

# ISO 639-1 codes by language family.
_LANGUAGES_BY_FAMILY = {
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd",
    "Finnic": "et fi",
    "Germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "Indo-Aryan": "as bn gu hi mr ne pa ur",
    "Iranian": "fa ku ps tg",
    "Malayo-Polynesian": "id jv ms su tl",
    "Romance": "ca es fr gl it oc pt ro",
    "Semitic": "am ar he mt",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Turkic": "az kk ky tk tr tt uz",
}
LANGUAGE_FAMILIES = {
    code: family
    for family, codes in _LANGUAGES_BY_FAMILY.items()
    for code in codes.split()
}

_FEATURE_BITS = 18
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Maps a decision value of 1, the SVM margin boundary, to a confidence of 0.98.
_CONFIDENCE_SLOPE = 4.0
_MAX_EXCERPT_LENGTH = 12
_MODEL_KIND = "language model"

# Distinct keys in ascending order, and their counts.
NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FamilyClassifier:
    """The one-vs-rest detector and one-vs-one SVMs for a language family.

    ``duels`` maps each pair of indices into ``languages`` to an SVM whose positive class is the first of the pair.
    """

    languages: list[str]
    detector: LinearSvm
    duels: dict[tuple[int, int], LinearSvm]

    def vote(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's most-voted language and its minimum pairwise margin, which also breaks ties."""
        votes = np.zeros((len(features.offsets) - 1, len(self.languages)))
        min_margins = np.full(votes.shape, np.inf)
        for pair, svm in self.duels.items():
            margins = svm.margins(features)
            for language_idx, signed_margins in zip(pair, (margins, -margins)):
                votes[:, language_idx] += signed_margins > 0
                min_margins[:, language_idx] = np.minimum(
                    min_margins[:, language_idx], signed_margins
                )
        candidate_margins = np.where(
            votes == votes.max(axis=1, keepdims=True), min_margins, -np.inf
        )
        return np.array(self.languages, object)[
            candidate_margins.argmax(axis=1)
        ], candidate_margins.max(axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model with one classifier per language family."""

    families: list[FamilyClassifier]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new directory, storing each family's detector followed by its pairwise SVMs."""
        svms = [
            svm
            for family in self.families
            for svm in (family.detector, *family.duels.values())
        ]
        arrays = {
            "languages": np.array(
                [language for family in self.families for language in family.languages],
                str,
            ),
            "family_sizes": np.array(
                [len(family.languages) for family in self.families], int
            ),
            "weights": np.array([svm.weights for svm in svms]),
            "biases": np.array([svm.bias for svm in svms]),
        }
        save_arrays(spark, arrays, _MODEL_KIND, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        arrays = load_arrays(spark, _MODEL_KIND, folder)
        languages = iter(arrays["languages"].tolist())
        svms = map(LinearSvm, arrays["weights"], arrays["biases"].tolist())
        return cls(
            [
                FamilyClassifier(
                    list(islice(languages, size)),
                    next(svms),
                    dict(zip(combinations(range(size), 2), svms)),
                )
                for size in arrays["family_sizes"].tolist()
            ]
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based on the full text. Requires no shuffle.

        Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model is empty.
        Exact ties are broken alphabetically. Duplicate rows are preserved, and empty input gives empty output.
        Existing columns with the same names are overwritten.
        """
        text = F.col("text")
        prediction_col = unique_column_name(docs, "guess")
        valid_text = F.when(_has_letter(text), F.make_valid_utf8(text))
        return (
            docs.withColumn(
                prediction_col,
                map_batches(
                    valid_text, self.predict, "struct<lang_pred: string, score: double>"
                ),
            )
            .withColumns(
                {name: F.col(prediction_col)[name] for name in ("lang_pred", "score")}
            )
            .drop(prediction_col)
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the predicted language and confidence for each text. Null texts are undetermined."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            features = _extract_ngram_features(texts)
            is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
            margins = np.stack(
                [family.detector.margins(features) for family in self.families]
            )
            second_best, best = np.sort(
                np.vstack([margins, np.full(len(texts), -np.inf)]), axis=0
            )[-2:]
            family_preds = margins.argmax(axis=0)
            family_scores = _margins_to_confidence((best - second_best) / 2)
            for family_idx in np.unique(family_preds[is_valid]):
                row_indices = np.flatnonzero((family_preds == family_idx) & is_valid)
                languages[row_indices], min_margins = self.families[family_idx].vote(
                    features.take(row_indices)
                )
                scores[row_indices] = family_scores[
                    row_indices
                ] * _margins_to_confidence(min_margins)
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, str] = LANGUAGE_FAMILIES,
    bounds: SampleBounds = SampleBounds(),
) -> LanguageModel:
    """Fit a model on a language-balanced sample of ``text`` and ``lang``, limited by ``bounds``.

    Rows with a null language or no letters are ignored. A variant such as ``pt-BR`` belongs to the family of
    its base language. A language missing from ``families`` forms its own family with its variants.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        "text", F.col("lang").alias("label")
    )
    examples = bounds.collect(
        bounds.draw(labelled, by="text").filter(_has_letter(F.col("text")))
    )
    # Augment with short excerpts so the model handles short texts as well as full pages.
    texts = examples["text"].to_pylist()
    texts = pa.array(texts + _extract_excerpts(texts), pa.string())
    features = [
        row
        for batch in iter_batches(texts)
        for row in _extract_ngram_features(batch).split()
    ]
    labels = np.array(examples["label"].to_pylist() * 2, object)

    def fit_binary_svm(positive: list[str], negative: list[str]) -> LinearSvm:
        row_indices = np.flatnonzero(np.isin(labels, positive + negative))
        return train_svm(
            [features[i] for i in row_indices],
            np.isin(labels[row_indices], positive),
            1 << _FEATURE_BITS,
        )

    languages_by_family: dict[str, list[str]] = {}
    for language in sorted(set(labels)):
        base = language.replace("_", "-").partition("-")[0].lower()
        languages_by_family.setdefault(
            families.get(language) or families.get(base, base), []
        ).append(language)
    return LanguageModel(
        [
            FamilyClassifier(
                languages,
                fit_binary_svm(languages, sorted(set(labels) - set(languages))),
                {
                    (i, j): fit_binary_svm([languages[i]], [languages[j]])
                    for i, j in combinations(range(len(languages)), 2)
                },
            )
            for languages in languages_by_family.values()
        ]
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _margins_to_confidence(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -_CONFIDENCE_SLOPE * margins))


def _extract_excerpts(texts: list[str]) -> list[str]:
    rng, excerpts = np.random.default_rng(0), []
    for words in map(str.split, texts):
        start = rng.integers(len(words))
        excerpts.append(
            " ".join(words[start : start + 1 + rng.integers(_MAX_EXCERPT_LENGTH)])
        )
    return excerpts


def _extract_ngram_features(texts: pa.Array) -> SparseRows:
    """Return the square roots of each text's relative hashed n-gram frequencies, giving rows with unit L2 norm."""
    code_points, offsets = to_code_points(
        pad_texts(texts, " ", " " * _MAX_NGRAM_LENGTH)
    )
    key_dtype = np.min_scalar_type(len(texts) << _FEATURE_BITS)
    base_keys = np.arange(len(texts) + 1, dtype=key_dtype) << _FEATURE_BITS
    chunks = iter_overlapping_chunks(code_points, _MAX_NGRAM_LENGTH - 1)
    keys, counts = reduce(
        _merge_counts,
        (_count_ngrams(chunk, offsets - start, base_keys) for start, chunk in chunks),
    )
    row_offsets = np.searchsorted(keys, base_keys)
    totals = np.add.reduceat(counts, row_offsets[:-1]).astype(np.float32)
    frequencies = counts.astype(np.float32) / np.repeat(totals, np.diff(row_offsets))
    return SparseRows(
        row_offsets,
        (keys & (1 << _FEATURE_BITS) - 1).astype(np.int32),
        np.sqrt(frequencies),
    )


def _count_ngrams(
    code_points: np.ndarray, offsets: np.ndarray, base_keys: np.ndarray
) -> NgramCounts:
    """Count the n-grams that start in a chunk. Each key is the text's base key plus the n-gram's hash."""
    code_points, n_starts = (
        normalise_code_points(code_points, "LM") + np.uint32(1),
        len(code_points) - _MAX_NGRAM_LENGTH + 1,
    )
    row_keys = np.repeat(base_keys[:-1], np.diff(offsets.clip(0, n_starts)))
    # Assign n-grams that would cross into the next text to a sentinel row, which is dropped below.
    crossing = offsets[1:, None] - np.arange(1, _MAX_NGRAM_LENGTH)
    row_keys[crossing[(crossing >= 0) & (crossing < n_starts)]] = base_keys[-1]

    keys, hashes = [], np.zeros(n_starts, np.uint32)
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes + code_points[shift : shift + n_starts]) * _HASH_MULTIPLIER
        keys.append(row_keys | hashes >> (32 - _FEATURE_BITS))
    keys = np.concatenate(keys)
    keys.sort()
    keys = keys[: np.searchsorted(keys, base_keys[-1])]
    starts = find_run_starts(keys)
    return keys[starts], np.diff(starts, append=len(keys))


def _merge_counts(one: NgramCounts, other: NgramCounts) -> NgramCounts:
    keys, counts = map(np.concatenate, zip(one, other))
    order = np.argsort(keys, kind="stable")
    starts = find_run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts)
