"""Document quality classifier: a factorisation machine over word, structural and metadata features.

Each feature has a linear weight and a latent factor vector, and pairwise interactions are modelled
by the dot product of those vectors (Rendle, 2010). The sum over all pairs is half the difference
between the squared sum and the sum of squares, so scoring is linear in the number of features.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, lit, log2, pmod, signum, xxhash64
from pyspark.sql.types import NumericType

from starlex.llm.batches import (
    with_arrow_columns,
    lengths_to_bounds,
    from_lists,
    owners,
    concat_ranges,
    to_lists,
)
from starlex.llm.characters import (
    GOLDEN_RATIO_64,
    Characters,
    WordHasher,
    WordHashes,
    mix64,
)
from starlex.llm.columns import document_id, text_or_empty
from starlex.llm.samples import bounded_sample, join_sampled_documents

# Feature slot layout: hashed words, then hashed metadata, then structural statistics.
_WORD_SLOTS = 1 << 17
_METADATA_SLOTS = 1 << 12
_STRUCTURE_SLOTS = 1 << 8
SLOTS = _WORD_SLOTS + _METADATA_SLOTS + _STRUCTURE_SLOTS
_BINS = 12
_INDICATOR_VALUE = 0.25
_BATCH_SIZE = 64


class Features(NamedTuple):
    """Sparse feature matrix in CSR format with no empty rows. Row ``n`` starts at ``bounds[n]``."""

    slots: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def rows(self, row_indices: np.ndarray) -> "Features":
        lengths = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entries = concat_ranges(self.bounds[row_indices], lengths)
        return Features(
            self.slots[entries], self.values[entries], lengths_to_bounds(lengths)
        )


@dataclass(frozen=True)
class QualityModel:
    """Factorisation machine. ``parameters[0]`` holds linear weights; other rows hold factors."""

    parameters: np.ndarray
    metadata: tuple[str, ...] = ()

    def logits(self, features: Features) -> np.ndarray:
        return self._forward(features)[0]

    def _forward(self, features: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = features.bounds[:-1]
        terms = self.parameters.take(features.slots, axis=1) * features.values
        sums = np.add.reduceat(terms, starts, axis=1)
        sum_of_squares = np.add.reduceat(np.square(terms[1:]).sum(axis=0), starts)
        return sums[0] + (sum(np.square(sums[1:])) - sum_of_squares) / 2, terms, sums

    def gradient(
        self, features: Features, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active slots and the gradient of the mean log loss for their parameters."""
        logits, terms, sums = self._forward(features)
        rows = owners(features.bounds)
        grads = sums.take(rows, axis=1) - terms
        grads[0] = 1
        grads *= (_sigmoid(logits) - labels)[rows] * features.values / len(labels)
        active_slots, inverse = np.unique(features.slots, return_inverse=True)
        return active_slots, np.stack([np.bincount(inverse, grad) for grad in grads])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_rows: int = 10_000,
    rank: int = 8,
    steps: int = 500,
) -> QualityModel:
    """Fit a model to ``labels.quality`` on the full text of up to ``max_rows`` labelled documents.

    ``metadata`` lists extra feature columns of ``docs``; null is treated as its own category.
    Labels other than 0 and 1 and rows with a null id are ignored, and ids are deduplicated.
    If there are no labelled documents, the model scores every document 0.5.
    """
    quality = col("quality").cast("int")
    valid_labels = labels.filter(quality.isin(0, 1)).select(
        document_id(), quality.alias("label")
    )
    inputs = docs.select(
        document_id(), text_or_empty(), _metadata_slots(docs, metadata)
    )
    hasher = WordHasher()

    def featurize(texts: pa.Array, metadata_slots: pa.Array) -> list[pa.Array]:
        slots, values, bounds = extract_features(texts, metadata_slots, hasher)
        return [to_lists(slots, bounds), to_lists(values, bounds)]

    sample = join_sampled_documents(inputs, bounded_sample(valid_labels, max_rows))
    schema = "slots array<int>, values array<float>"
    featurized = with_arrow_columns(
        sample, featurize, schema, col("text"), col("metadata")
    )
    table = (
        featurized.select("doc_id", "label", "slots", "values")
        .toArrow()
        .sort_by("doc_id")
    )
    model = QualityModel(np.zeros((1 + rank, SLOTS), np.float32), tuple(metadata))
    if table.num_rows:
        features = Features(from_lists(table["slots"])[0], *from_lists(table["values"]))
        train(model, features, table["label"].to_numpy(), steps)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, to every row, including null and empty texts.

    The score depends only on the row's text and metadata, so duplicate rows get the same score.
    """
    hasher = WordHasher()

    def score_batch(texts: pa.Array, metadata_slots: pa.Array) -> list[np.ndarray]:
        return [_sigmoid(model.logits(extract_features(texts, metadata_slots, hasher)))]

    metadata = _metadata_slots(docs, model.metadata)
    return with_arrow_columns(
        docs, score_batch, "score double", text_or_empty(), metadata
    )


def train(
    model: QualityModel,
    features: Features,
    labels: np.ndarray,
    steps: int,
    learning_rate: float = 0.3,
    l2_penalty: float = 1e-4,
) -> None:
    """Minimise the log loss in place with mini-batch AdaGrad. Unused slots stay zero."""
    rng = np.random.default_rng(0)
    parameters = model.parameters
    seen_slots = np.flatnonzero(np.bincount(features.slots))
    parameters[1:, seen_slots] = rng.normal(
        0, 0.02, (len(parameters) - 1, len(seen_slots))
    )
    # The many word features could overfit a small sample, so they start with a smaller step size.
    accumulator = np.full(parameters.shape, 1e-3, np.float32)
    accumulator[:, :_WORD_SLOTS] = 0.3
    for _ in range(steps):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        slots, gradient = model.gradient(
            features.rows(batch_indices), labels[batch_indices]
        )
        current = parameters.take(slots, axis=1)
        gradient += l2_penalty * current
        accumulator[:, slots] = grad_sq_sum = accumulator.take(
            slots, axis=1
        ) + np.square(gradient)
        parameters[:, slots] = current - learning_rate * gradient / np.sqrt(grad_sq_sum)


def extract_features(
    texts: pa.Array, metadata_slots: pa.Array, hasher: WordHasher
) -> Features:
    """Extract L2-normalised word features, raw and binned structural statistics, and metadata."""
    words = hasher(texts)
    terms, counts, bounds = words.counted()
    rows = owners(bounds)
    statistics = _structural_features(texts, words, np.diff(bounds))
    stat_slots = (
        _WORD_SLOTS + _METADATA_SLOTS + np.arange(statistics.shape[1]) * (_BINS + 1)
    )
    bin_slots = (
        stat_slots + 1 + np.minimum(statistics * _BINS, _BINS - 1).astype(np.int64)
    )
    indicators = np.hstack(
        [bin_slots, from_lists(metadata_slots)[0].reshape(len(texts), -1)]
    )
    fixed_slots = np.hstack([np.broadcast_to(stat_slots, statistics.shape), indicators])
    fixed_values = np.hstack([statistics, np.full(indicators.shape, _INDICATOR_VALUE)])

    width = fixed_slots.shape[1]
    offsets = np.repeat(bounds[1:], width)
    slots = np.insert(
        (terms % _WORD_SLOTS).astype(np.int32), offsets, fixed_slots.ravel()
    )
    values = np.insert(
        np.sqrt(counts / np.diff(words.bounds)[rows]), offsets, fixed_values.ravel()
    )
    return Features(
        slots, values.astype(np.float32), bounds + width * np.arange(len(bounds))
    )


def _character_kinds(alphabet: np.ndarray) -> np.ndarray:
    """Classify as 0 to 6: uppercase, other letter, digit, newline, space, punctuation or symbol."""
    conditions = [
        np.strings.isupper(alphabet),
        np.strings.isalpha(alphabet),
        np.strings.isdigit(alphabet),
        alphabet == "\n",
        np.strings.isspace(alphabet),
        np.isin(alphabet, list(".,;:'\"()-")),
    ]
    return np.select(conditions, range(len(conditions)), len(conditions)).astype(
        np.uint8
    )


def _structural_features(
    texts: pa.Array, words: WordHashes, n_distinct_words: np.ndarray
) -> np.ndarray:
    """Return one row of statistics in [0, 1] per text. The first column is a constant bias term."""
    characters = Characters.spaced(texts)
    kinds = characters.classify(_character_kinds)
    n_chars = np.diff(characters.bounds)
    n_words = np.diff(words.bounds)
    ratios = [
        np.add.reduceat(kinds == kind, characters.bounds[:-1], dtype=np.int32) / n_chars
        for kind in range(7)
    ]
    rows, hashes = owners(words.bounds), words.hashes
    adjacent_repeat_rows = rows[1:][
        (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    ]
    n_trigrams = np.maximum(n_words - 2, 0)
    trigrams = mix64(
        (hashes[:-2] * GOLDEN_RATIO_64 + hashes[1:-1]) * GOLDEN_RATIO_64 + hashes[2:]
    )
    *_, distinct_trigram_bounds = WordHashes(
        trigrams[rows[2:] == rows[:-2]], lengths_to_bounds(n_trigrams)
    ).counted()
    ratios += [
        np.bincount(adjacent_repeat_rows, minlength=len(texts))
        / np.maximum(n_words, 1),
        (n_words - n_distinct_words) / np.maximum(n_words, 1),
        (n_trigrams - np.diff(distinct_trigram_bounds)) / np.maximum(n_trigrams, 1),
        n_words / n_chars,
        1 / (1 + n_words),
    ]
    log_length = np.minimum(np.log1p(n_words) / 10, 1)
    return np.column_stack([np.ones(len(texts)), log_length, *np.sqrt(ratios)])


def _metadata_slots(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each column to a feature slot. Numeric values are first bucketed on a log2 scale."""
    slots = []
    for name in columns:
        value = col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = signum(value) * floor(log2(F.abs(value.cast("double")) + 1))
        slots.append(
            _WORD_SLOTS + pmod(xxhash64(lit(name), value), lit(_METADATA_SLOTS))
        )
    return array(*slots).cast("array<int>").alias("metadata")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits.astype(np.float64) / 2)) / 2
