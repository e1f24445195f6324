"""A paragraph classifier for license families: logistic regression over sparse word n-grams."""

import random
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import cycle, islice, product
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql import SparkSession

from tastemesh.llm.classify import license_templates
from tastemesh.llm.common.ragged import RaggedArray
from tastemesh.llm.common.words import PUNCTUATION_TRANSLATION, shingles, split_words
from tastemesh.plans.branches import map_concurrently

NONE, UNKNOWN = "none", "unknown"

EXAMPLES_PER_CLASS = 250
SCATTERED_PER_CLASS = 40
WORD_DROPOUT = 0.08
MAX_PROSE_SIMILARITY = 0.5

# Fraction of the families, and of the remaining families' templates, held out for calibration.
HELD_OUT_SHARE = 0.15
TEMPERATURES = np.geomspace(0.25, 4, 17)
UNKNOWN_OFFSETS = np.linspace(0, 1, 5)

# Fraction of true notices that the confidence threshold may reject as unknown.
REJECTED_SHARE = 0.01


class LicenseDetections(NamedTuple):
    """Indices of the paragraphs that contain license text, with the classification of each."""

    paragraphs: np.ndarray
    family: np.ndarray
    predicted: np.ndarray
    probability: np.ndarray
    similarity: np.ndarray
    evidence: np.ndarray


class _Example(NamedTuple):
    name: str
    text: str
    source: str


@dataclass(frozen=True)
class TemplateVocabulary:
    """Unigram and bigram vocabulary of all known texts, used to featurize and match templates."""

    vocabulary: np.ndarray
    families: np.ndarray
    texts: tuple[str, ...]

    @classmethod
    def of(cls, templates: list[tuple[str, str]]) -> Self:
        families, texts = zip(*templates)
        corpus = [
            *texts,
            *license_templates.build_unknown_notices(),
            *license_templates.HARD_NEGATIVES,
        ]
        corpus += [
            *license_templates.build_negated_notices(),
            license_templates.LEGAL_WORDS,
        ]
        corpus += [
            keyword
            for keywords in license_templates.FAMILY_KEYWORDS.values()
            for keyword in keywords
        ]
        hashes = np.concatenate(
            [ngrams.values for ngrams in _ngrams(encode_paragraphs(corpus))]
        )
        return cls(np.unique(hashes), np.array(families), texts)

    def features(self, paragraphs: RaggedArray) -> RaggedArray:
        """Return the distinct vocabulary indices of each paragraph's n-grams."""
        rows, features = [], []
        for ngrams in _ngrams(paragraphs):
            vocab_indices = (
                pc.index_in(ngrams.values, pa.array(self.vocabulary))
                .fill_null(-1)
                .to_numpy()
            )
            in_vocab = np.flatnonzero(vocab_indices >= 0)
            rows.append(ngrams.rows[in_vocab])
            features.append(vocab_indices[in_vocab])
        return RaggedArray.of_sets(
            np.concatenate(rows), np.concatenate(features), len(paragraphs)
        )

    def similarities(self, features: RaggedArray) -> np.ndarray:
        """Return the weighted fraction of each template (column) found in each paragraph (row).

        The score is 0 if the template contains a keyword of its family and the paragraph does not.
        """
        scores = np.zeros((len(features), len(self.texts)))
        has_no_keyword = ~self._marks.any(axis=0)
        for row_scores, row in zip(scores, features):
            row_scores[:] = self._shares[row].sum(axis=0) * (
                has_no_keyword | self._marks[row].any(axis=0)
            )
        return scores.round(4)

    def sounds_legal(self, features: RaggedArray) -> np.ndarray:
        """Return whether each paragraph contains any of the ``LEGAL_WORDS``."""
        legal_indices = self._positions(license_templates.LEGAL_WORDS.split())
        return features.sum(np.isin(features.values, legal_indices)) > 0

    @cached_property
    def n_words(self) -> np.ndarray:
        """The word count of each template."""
        return np.array([len(text.split()) for text in self.texts])

    def _positions(self, phrases: Iterable[str]) -> np.ndarray:
        """Return the vocabulary indices of one- or two-word phrases."""
        unigrams, bigrams = _ngrams(encode_paragraphs(phrases))
        first_words = unigrams.values[unigrams.offsets[:-1]]
        return np.searchsorted(
            self.vocabulary, np.where(unigrams.lengths > 1, bigrams.values, first_words)
        )

    @cached_property
    def _marks(self) -> np.ndarray:
        """N-gram by template mask of family keywords. A match needs one of them, if any are set."""
        keyword_mask = np.zeros(self._shares.shape, bool)
        for column, family in enumerate(self.families):
            if family in license_templates.FAMILY_KEYWORDS:
                keyword_indices = self._positions(
                    license_templates.FAMILY_KEYWORDS[family]
                )
                keyword_mask[keyword_indices, column] = self._shares[
                    keyword_indices, column
                ].any()
        return keyword_mask

    @cached_property
    def _shares(self) -> np.ndarray:
        """N-gram weights, normalized per template. N-grams used by more families weigh less."""
        features = self.features(encode_paragraphs(self.texts))
        term_matrix = np.zeros((len(self.vocabulary), len(self.texts)), np.float32)
        term_matrix[features.values, features.rows] = 1
        by_family = (
            term_matrix[:, self.families == name] for name in set(self.families)
        )
        n_families = sum(family_matrix.max(axis=1) for family_matrix in by_family)
        weights = term_matrix / np.sqrt(n_families.clip(1))[:, None]
        return weights / weights.sum(axis=0)


@dataclass(frozen=True)
class LicenseModel:
    """License classifier. Class 0 is ordinary prose, 1 an unknown license, the rest families."""

    wording: TemplateVocabulary
    classes: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    min_probability: float = 0.0

    @classmethod
    def train(
        cls,
        spark: SparkSession,
        prose: list[str],
        templates: list[tuple[str, str]] | None = None,
        seed: int = 42,
    ) -> Self:
        """Train on augmented ``(family, text)`` templates, such as the paragraphs of full licenses.

        ``prose`` supplies negative examples; paragraphs that resemble a template are excluded.
        Calibration uses a second model, evaluated on held-out templates and entire families.
        """
        vocab = TemplateVocabulary.of(templates or license_templates.build_templates())
        rng = random.Random(seed)
        examples = _generate_examples(vocab, prose, rng)
        train_set, validation_set = _train_validation_split(examples, rng)
        calibration_model, model = map_concurrently(
            spark,
            lambda dataset: cls._fitted(spark, vocab, dataset),
            [train_set, examples],
        )
        temperature, offset = calibration_model._likeliest_scaling(validation_set)
        threshold = calibration_model._scaled(temperature, offset)._least_confidence(
            validation_set
        )
        return replace(model._scaled(temperature, offset), min_probability=threshold)

    def classify(
        self, paragraphs: RaggedArray, min_similarity: float
    ) -> LicenseDetections:
        """Detect notices, confirming a family if probability and similarity meet the thresholds."""
        features = self.wording.features(paragraphs)
        logits = self._logits(features)
        candidates = np.flatnonzero(logits.argmax(axis=1))
        features = features.take(candidates)
        probabilities = _softmax(logits[candidates])
        predicted = self.classes[probabilities.argmax(axis=1)]
        probability = probabilities.max(axis=1)
        scores = self.wording.similarities(features) * (
            predicted[:, None] == self.wording.families
        )
        similarity = scores.max(axis=1)
        is_confirmed = (probability >= self.min_probability) & (
            similarity >= min_similarity
        )
        evidence = (scores * (scores >= min_similarity) * self.wording.n_words).max(
            axis=1
        ) * is_confirmed
        family = np.where(is_confirmed, predicted, UNKNOWN)
        is_notice = is_confirmed | self.wording.sounds_legal(features)
        columns = candidates, family, predicted, probability, similarity, evidence
        return LicenseDetections(*(column[is_notice] for column in columns))

    @classmethod
    def _fitted(
        cls, spark: SparkSession, vocab: TemplateVocabulary, examples: list[_Example]
    ) -> Self:
        families = {example.name for example in examples} - {NONE, UNKNOWN}
        classes = [NONE, UNKNOWN, *sorted(families)]
        vocab_size = len(vocab.vocabulary)
        features = vocab.features(
            encode_paragraphs(example.text for example in examples)
        )
        rows = [
            (
                float(classes.index(example.name)),
                SparseVector(vocab_size, indices, np.ones(len(indices))),
            )
            for example, indices in zip(examples, features)
        ]
        lr_model = LogisticRegression(
            family="multinomial", regParam=1e-4, standardization=False, maxIter=40
        ).fit(spark.createDataFrame(rows, ["label", "features"]).coalesce(1))
        weights = lr_model.coefficientMatrix.toArray().T.astype(np.float32, order="C")
        return cls(
            vocab, np.array(classes), weights, lr_model.interceptVector.toArray()
        )

    def _logits(self, features: RaggedArray) -> np.ndarray:
        return features.sum(self.weights[features.values]) + self.intercepts

    def _judged(self, examples: list[_Example]) -> tuple[np.ndarray, np.ndarray]:
        """Return the examples' logits and true labels. Unseen families are labelled unknown."""
        class_to_index = {name: index for index, name in enumerate(self.classes)}
        features = self.wording.features(
            encode_paragraphs(example.text for example in examples)
        )
        return self._logits(features), np.array(
            [class_to_index.get(row.name, 1) for row in examples]
        )

    def _likeliest_scaling(self, examples: list[_Example]) -> tuple[float, float]:
        """Grid-search the temperature and unknown-class offset that maximize the log-likelihood."""
        logits, labels = self._judged(examples)

        def log_likelihood(scaling: tuple[float, float]) -> float:
            scaled_logits = logits / scaling[0] + scaling[1] * (self.classes == UNKNOWN)
            return np.log(_softmax(scaled_logits)[np.arange(len(labels)), labels]).sum()

        return max(product(TEMPERATURES, UNKNOWN_OFFSETS), key=log_likelihood)

    def _scaled(self, temperature: float, offset: float) -> Self:
        intercepts = self.intercepts / temperature + offset * (self.classes == UNKNOWN)
        return replace(
            self, weights=self.weights / np.float32(temperature), intercepts=intercepts
        )

    def _least_confidence(self, examples: list[_Example]) -> float:
        logits, labels = self._judged(examples)
        true_positive_logits = logits[(labels > 1) & (logits.argmax(axis=1) == labels)]
        confidences = _softmax(true_positive_logits).max(axis=1)
        return np.quantile(confidences, REJECTED_SHARE) if len(confidences) else 0.0


def encode_paragraphs(texts: Iterable[str]) -> RaggedArray:
    return RaggedArray.of_bytes([text.encode() for text in texts])


def _ngrams(paragraphs: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
    words = split_words(paragraphs, PUNCTUATION_TRANSLATION).hashes
    return words, shingles(words, 2)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _generate_examples(
    vocab: TemplateVocabulary, prose: list[str], rng: random.Random
) -> list[_Example]:
    """Generate labelled paragraphs with word dropout, usually prefixed by prose or another clause.

    Templates with a filler between their words are added as negatives, so the model learns that
    the same words do not declare a license unless they are adjacent.
    """
    max_similarities = vocab.similarities(vocab.features(encode_paragraphs(prose))).max(
        axis=1
    )
    prose = [
        text
        for text, similarity in zip(prose, max_similarities)
        if similarity < MAX_PROSE_SIMILARITY
    ]
    texts_by_label = {
        NONE: license_templates.HARD_NEGATIVES,
        UNKNOWN: license_templates.build_unknown_notices(),
    }
    for family, text in zip(vocab.families.tolist(), vocab.texts):
        texts_by_label.setdefault(family, []).append(text)

    examples = [
        _Example(NONE, text, text)
        for text in [*prose, *license_templates.build_negated_notices() * 2]
    ]
    for label, texts in texts_by_label.items():
        for text in islice(cycle(texts), SCATTERED_PER_CLASS):
            examples.append(_Example(NONE, " apart ".join(text.split()), text))
        contexts = [[""], prose or [""]]
        if label not in (NONE, license_templates.PROPRIETARY_FAMILY):
            contexts.append(
                [
                    *license_templates.GENERIC_CLAUSES,
                    *license_templates.PROPRIETARY_NOTICES * 2,
                ]
            )
        for text in islice(cycle(texts), max(EXAMPLES_PER_CLASS, 2 * len(texts))):
            dropout = rng.random() if label == NONE else WORD_DROPOUT
            words = [word for word in text.split() if rng.random() > dropout]
            context = rng.choice(rng.choice(contexts))
            examples.append(_Example(label, " ".join([context, *words]), text))
    return examples


def _train_validation_split(
    examples: list[_Example], rng: random.Random
) -> list[list[_Example]]:
    """Split into training and validation sets, holding out entire families and source texts."""

    def sample_held_out(values: set[str]) -> set[str]:
        return set(rng.sample(sorted(values), round(HELD_OUT_SHARE * len(values))))

    held_out_families = sample_held_out(
        {example.name for example in examples} - {NONE, UNKNOWN}
    )
    held_out_sources = sample_held_out({example.source for example in examples})
    splits = [[], []]
    for example in examples:
        splits[
            example.name in held_out_families or example.source in held_out_sources
        ].append(example)
    return splits
