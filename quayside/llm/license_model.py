"""Classify paragraphs by license family using logistic regression on sparse word n-grams.

There are two classes in addition to the families: ``none`` for ordinary text and ``unknown`` for
declarations of any other license. Probabilities are calibrated by temperature scaling on held-out
paragraphs.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm import license_templates as known
from quayside.llm.batches import offsets_to_parent_indices, sorted_distinct
from quayside.llm.words import TokenizedTexts, split_terms

CLASSES = (*(family.name for family in known.FAMILIES), known.UNKNOWN, known.NONE)
_UNKNOWN = CLASSES.index(known.UNKNOWN)
_NONE = CLASSES.index(known.NONE)

_PARAGRAPHS_PER_CLASS = 300
_HOLDOUT_FRACTION = 0.2
_STEPS, _STEP_SIZE, _PENALTY = 150, 0.25, 2e-5
# Minimum fraction of the best-matching template a paragraph must contain to confirm a prediction.
_MIN_COVERAGE = 0.6


class Finding(NamedTuple):
    family: str
    probability: float
    coverage: float
    confirmed: bool


class Features:
    """Unigram and bigram vocabulary built from all license templates and hard negatives."""

    def __init__(self) -> None:
        self.templates = [
            (text, family_id)
            for family_id, family in enumerate(known.FAMILIES)
            for text in known.templates(family)
        ]
        other_licenses = [
            template.format(title)
            for template in known.STATEMENT_TEMPLATES
            for title in known.OTHER_TITLES
        ]
        tokens = _tokenize(
            pa.array([*dict(self.templates), *other_licenses, *known.HARD_NEGATIVES])
        )
        self._words = pc.unique(tokens.vocabulary)
        self._grams = sorted_distinct(self._grams_of(tokens)[1])

    def __len__(self) -> int:
        return len(self._grams)

    def of(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (paragraph, feature) index pairs as two arrays, sorted by paragraph."""
        row_ids, ngrams = self._grams_of(_tokenize(paragraphs))
        feature_ids = np.searchsorted(self._grams, ngrams).clip(max=len(self) - 1)
        flat_indices = (row_ids * len(self) + feature_ids)[
            self._grams[feature_ids] == ngrams
        ]
        return np.divmod(sorted_distinct(flat_indices), len(self))

    def _grams_of(self, tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        word_ids = (
            pc.index_in(tokens.vocabulary, self._words)
            .fill_null(-1)
            .to_numpy()[tokens.ids]
        )
        positions = np.flatnonzero(word_ids >= 0)
        unigrams = word_ids[positions].astype(np.int64)
        row_ids = offsets_to_parent_indices(tokens.borders)[positions]
        bigram_starts = np.flatnonzero(
            (np.diff(positions) == 1) & (np.diff(row_ids) == 0)
        )
        bigrams = (unigrams[bigram_starts] + 1) * len(self._words) + unigrams[
            bigram_starts + 1
        ]
        return np.concatenate([row_ids, row_ids[bigram_starts]]), np.concatenate(
            [unigrams, bigrams]
        )


def _tokenize(paragraphs: pa.Array) -> TokenizedTexts:
    tokens = split_terms(paragraphs)
    normalized = pc.replace_substring(tokens.vocabulary, "licenc", "licens").cast(
        pa.string()
    )
    return tokens._replace(vocabulary=normalized)


class LicenseModel:
    """License classifier. ``weights`` has one row per class, with the bias in the last column."""

    def __init__(self, weights: np.ndarray):
        self._weights = weights
        self._features = Features()
        texts, family_ids = zip(*self._features.templates)
        self._template_family = np.array(family_ids)
        feature_matrix = np.zeros((len(self._features), len(texts)))
        feature_matrix[self._features.of(pa.array(texts))[::-1]] = 1
        # Down-weight n-grams shared by many families, since they are less discriminative.
        family_counts = sum(
            feature_matrix[:, self._template_family == i].any(axis=1)
            for i in set(family_ids)
        )
        self._templates = feature_matrix / np.maximum(family_counts, 1)[:, None]
        self._template_sizes = self._templates.sum(axis=0)

    def probabilities(self, paragraphs: pa.Array) -> np.ndarray:
        """Return class probabilities, with a row per paragraph and columns in `CLASSES` order."""
        return _softmax(
            _logits(self._weights, *self._features.of(paragraphs), len(paragraphs))
        ).T

    def findings(self, paragraphs: pa.Array) -> Iterator[tuple[int, Finding]]:
        """Yield (index, finding) for paragraphs that declare a license with probability above 0.5.

        The family is ``unknown`` unless a single family has a probability above 0.5.
        """
        row_ids, feature_ids = self._features.of(paragraphs)
        probs = _softmax(_logits(self._weights, row_ids, feature_ids, len(paragraphs)))
        for row_id in np.flatnonzero(probs[_NONE] < 0.5).tolist():
            label = int(probs[:_NONE, row_id].argmax())
            label = label if probs[label, row_id] > 0.5 else _UNKNOWN
            start, stop = np.searchsorted(row_ids, [row_id, row_id + 1])
            coverage = self._coverage(feature_ids[start:stop], label)
            probability = float(probs[label, row_id])
            yield row_id, Finding(
                CLASSES[label], probability, coverage, coverage >= _MIN_COVERAGE
            )

    def _coverage(self, feature_ids: np.ndarray, family_id: int) -> float:
        """Return the features' highest weighted coverage of any template in the family."""
        coverages = self._templates[feature_ids].sum(axis=0) / self._template_sizes
        return float(coverages[self._template_family == family_id].max(initial=0))


def train(background: Sequence[str], seed: int = 0) -> np.ndarray:
    """Fit calibrated weights. ``background`` contains paragraphs with no license declaration."""
    texts, labels = zip(*generate_training_paragraphs(background, random.Random(seed)))
    features, labels = Features(), np.array(labels)
    is_holdout = np.random.default_rng(seed).random(len(texts)) < _HOLDOUT_FRACTION
    texts = pa.array(texts)
    weights = _fit_logistic_regression(
        *features.of(texts.filter(~is_holdout)), labels[~is_holdout], len(features)
    )

    y_true = labels[is_holdout]
    logits = _logits(weights, *features.of(texts.filter(is_holdout)), len(y_true))

    def log_loss(temperature: float) -> float:
        return -np.log(
            _softmax(logits / temperature)[y_true, np.arange(len(y_true))] + 1e-12
        ).sum()

    return weights / min(np.geomspace(0.5, 4, 25), key=log_loss)


def generate_training_paragraphs(
    background: Sequence[str], rng: random.Random
) -> Iterator[tuple[str, int]]:
    """Yield (text, label) examples from license templates, hard negatives and background text.

    About half of the templates and hard negatives are augmented with surrounding background words.
    """
    background = [*background, *known.HARD_NEGATIVES]

    def sample_snippet(max_words: int) -> str:
        words = rng.choice(background).split() or [""]
        start = rng.randrange(len(words))
        return " ".join(words[start : start + rng.randint(1, max_words)])

    def augment(texts: Sequence[str]) -> Iterator[str]:
        for i in range(max(_PARAGRAPHS_PER_CLASS, len(texts))):
            text = texts[i % len(texts)]
            yield (
                text
                if rng.random() < 0.5
                else f"{sample_snippet(12)} {text} {sample_snippet(12)}"
            )

    other_licenses = [
        template.format(title.format("Unlisted"))
        for template in known.STATEMENT_TEMPLATES
        for title in known.OTHER_TITLES
    ]
    texts_by_class = [
        *map(known.templates, known.FAMILIES),
        other_licenses,
        known.HARD_NEGATIVES,
    ]
    for label, texts in enumerate(texts_by_class):
        yield from ((text, label) for text in augment(texts))
    snippets = [sample_snippet(4) for _ in range(_PARAGRAPHS_PER_CLASS)] + [
        ""
    ] * _PARAGRAPHS_PER_CLASS
    yield from ((text, _NONE) for text in [*background, *snippets])


def _fit_logistic_regression(
    row_ids: np.ndarray, feature_ids: np.ndarray, labels: np.ndarray, n_features: int
) -> np.ndarray:
    """Fit L2-regularized multinomial logistic regression using full-batch Adam."""
    weights, moment1, moment2 = np.zeros((3, len(CLASSES), n_features + 1))
    for step in range(1, _STEPS + 1):
        errors = _softmax(_logits(weights, row_ids, feature_ids, len(labels)))
        errors[labels, np.arange(len(labels))] -= 1
        feature_grads = [
            np.bincount(feature_ids, error[row_ids], n_features) for error in errors
        ]
        gradient = np.column_stack([feature_grads, errors.sum(axis=1)]) / len(labels)
        gradient += _PENALTY * weights
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        scale = np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8
        weights = weights - _STEP_SIZE * moment1 / (1 - 0.9**step) / scale
    return weights


def _logits(
    weights: np.ndarray, row_ids: np.ndarray, feature_ids: np.ndarray, n_rows: int
) -> np.ndarray:
    return np.array(
        [np.bincount(row_ids, coef[feature_ids], n_rows) + coef[-1] for coef in weights]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
