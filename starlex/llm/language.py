"""Language identification from averaged subword embeddings, with calibrated rejection.

Each text is represented by the mean embedding of its hashed character n-grams, which a linear
softmax classifier maps to a language (Joulin et al., 2017). Part of the labelled sample is held out
to calibrate the probabilities and choose the rejection thresholds.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starlex.llm.batches import with_arrow_columns, owners, to_lists
from starlex.llm.characters import GOLDEN_RATIO_32, Characters
from starlex.llm.columns import document_id, text_or_empty
from starlex.llm.samples import bounded_sample, join_sampled_documents

UNDETERMINED = "und"
_SLOT_BITS = 18
_SLOTS = (1 << _SLOT_BITS) + 1
_LONGEST_NGRAM = 4
_CALIBRATE_EVERY = 5

# A text's distinct hash slots and the relative n-gram frequency of each.
NgramBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier over hashed character n-grams.

    ``embeddings`` has one column per hash slot, and ``seen`` marks the slots observed in training.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    seen: np.ndarray
    min_score: float = 0.0
    min_familiarity: float = 0.0

    def predict(self, texts: pa.Array) -> list:
        """Return the predicted language, its probability and a rejection flag for each text."""
        characters = Characters.spaced(pc.utf8_lower(texts))
        starts = characters.bounds[:-1]
        counts = np.zeros(len(texts))
        sums = np.zeros((len(self.embeddings) + 1, len(texts)))
        for slots in _ngram_slots(characters):
            counts += np.add.reduceat(slots > 0, starts, dtype=np.int32)
            for total, table in zip(sums, [self.seen, *self.embeddings]):
                total += np.add.reduceat(table.take(slots), starts)
        means = sums / np.maximum(counts, 1)
        probabilities = _softmax(means[1:].T @ self.output)
        predictions = np.array(self.languages, object)[probabilities.argmax(axis=1)]
        predictions[counts == 0] = UNDETERMINED
        scores = np.where(predictions == UNDETERMINED, 0.0, probabilities.max(axis=1))
        low_confidence = (scores < self.min_score) | (means[0] < self.min_familiarity)
        return [
            pa.array(predictions, pa.string()),
            scores,
            low_confidence | (counts == 0),
        ]


def fit_language_model(
    docs: DataFrame,
    max_rows: int = 3_000,
    dimensions: int = 16,
    steps: int = 8_000,
    precision: float = 0.95,
) -> LanguageModel:
    """Train a ``lang`` classifier on at most ``max_rows`` full documents, balanced by language.

    Rows with no id, no language or no letters are ignored, and each id is used once. The rejection
    threshold is the lowest score, starting from 0.5, at which the accepted calibration documents
    reach ``precision``. Without training data, the model predicts ``und`` for every text and
    rejects only texts with no letters.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        document_id(), "lang", text_or_empty()
    )
    sampled_ids = bounded_sample(
        labelled.select("doc_id", "lang"), max_rows, balance="lang"
    )
    sample = join_sampled_documents(labelled, sampled_ids.select("doc_id"))
    features = with_arrow_columns(
        sample,
        _extract_ngram_bags,
        "slots array<int>, shares array<float>",
        col("text"),
    )
    table = features.filter(F.size("slots") > 0).drop("text").toArrow()
    if not table.num_rows:
        zeros = np.zeros((1, _SLOTS), np.float32)
        return LanguageModel((UNDETERMINED,), zeros, np.zeros((1, 1)), zeros[0])

    # Read the bags zero-copy; Arrow's allocator would retain the memory used by a sorted copy.
    order = table["doc_id"].to_numpy().argsort()
    slots = table["slots"]
    freqs = table["shares"]
    bags = [(slots[i].values.to_numpy(), freqs[i].values.to_numpy()) for i in order]
    languages, labels = np.unique(table["lang"].to_numpy()[order], return_inverse=True)
    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == label)[_CALIBRATE_EVERY - 1 :: _CALIBRATE_EVERY]
        ] = True
    training, calibration = (
        [bags[i] for i in np.flatnonzero(mask)] for mask in (~is_holdout, is_holdout)
    )
    model = _train(tuple(languages), training, labels[~is_holdout], dimensions, steps)
    return (
        _calibrate(model, calibration, labels[is_holdout], precision)
        if calibration
        else model
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected`` to every row.

    Null texts and texts with no letters are labelled ``und``, scored 0 and rejected. Other texts
    get the most probable trained language, with ties broken by name, and are rejected if the score
    is too low or too few of their n-grams were seen in training. Predictions depend only on the
    text, so duplicate rows get the same result.
    """
    output_schema = "lang_pred string, score double, rejected boolean"
    return with_arrow_columns(docs, model.predict, output_schema, text_or_empty())


def _ngram_slots(characters: Characters) -> Iterator[np.ndarray]:
    """Yield the hash slot at every position for each n-gram length from 2 up.

    Positions where no n-gram starts get slot 0. N-grams stay within one run of letters, with the
    separator on either side acting as a word boundary marker.
    """
    size = len(characters.codes)
    codes = np.pad(
        characters.codes * characters.classify(np.strings.isalpha), (0, _LONGEST_NGRAM)
    )
    is_letter = codes > 0
    hashes = (codes[:size] + 1) * GOLDEN_RATIO_32
    valid = is_letter[:size] | is_letter[1 : size + 1]
    for offset in range(1, _LONGEST_NGRAM):
        hashes = (
            (hashes ^ (hashes >> 15)) + codes[offset : size + offset]
        ) * GOLDEN_RATIO_32
        yield (((hashes >> (32 - _SLOT_BITS)) + 1) * valid).astype(np.intp)
        valid = valid & is_letter[offset : size + offset]


def _extract_ngram_bags(texts: pa.Array) -> list[pa.Array]:
    characters = Characters.spaced(pc.utf8_lower(texts))
    rows = owners(characters.bounds) * _SLOTS
    keys = np.concatenate(
        [(rows + slots)[slots > 0] for slots in _ngram_slots(characters)]
    )
    keys, counts = np.unique(keys, return_counts=True)
    rows, slots = np.divmod(keys, _SLOTS)
    freqs = counts / np.bincount(rows, counts)[rows]
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    return [
        to_lists(slots.astype(np.int32), bounds),
        to_lists(freqs.astype(np.float32), bounds),
    ]


def _train(
    languages: tuple[str, ...],
    bags: list[NgramBag],
    labels: np.ndarray,
    dimensions: int,
    steps: int,
) -> LanguageModel:
    """Minimize log loss with SGD, decaying the learning rate linearly to zero.

    Each step averages a random sample of one document's n-grams. This acts like dropout, so the
    model generalizes to short texts even when trained only on long ones.
    """
    rng = np.random.default_rng(0)
    embeddings = np.zeros((_SLOTS, dimensions), np.float32)
    output_weights = rng.normal(0, dimensions**-0.5, (dimensions, len(languages)))
    for step, row in enumerate(rng.integers(len(bags), size=steps)):
        slots, freqs = bags[row]
        cdf = np.cumsum(freqs, dtype=np.float64)
        draws = rng.random(2 ** rng.integers(3, 9)) * cdf[-1]
        slots, counts = np.unique(
            slots[np.searchsorted(cdf, draws)], return_counts=True
        )
        freqs = counts / len(draws)
        hidden = freqs @ embeddings[slots]
        error = _softmax(hidden @ output_weights)
        error[labels[row]] -= 1
        error *= 1 - step / steps
        # Each slot contributes little to the mean, so embeddings need a much higher learning rate.
        embeddings[slots] -= 5 * np.outer(freqs, output_weights @ error)
        output_weights -= 0.05 * np.outer(hidden, error)

    seen = np.zeros(_SLOTS, np.float32)
    for slots, _ in bags:
        seen[slots] = 1
    # The output layer's rank is at most the number of languages, so project out the unused
    # embedding dimensions to avoid averaging them at inference.
    basis, output_weights = np.linalg.qr(output_weights)
    return LanguageModel(
        languages, basis.T.astype(np.float32) @ embeddings.T, output_weights, seen
    )


def _calibrate(
    model: LanguageModel, bags: list[NgramBag], labels: np.ndarray, precision: float
) -> LanguageModel:
    """Fit the softmax temperature and both rejection thresholds on held-out documents."""
    means = np.stack([model.embeddings[:, slots] @ freqs for slots, freqs in bags])
    logits = means @ model.output
    # Platt's label smoothing prevents overconfidence when the sample has no misclassifications.
    smoothing = 1 / (len(labels) + 2)
    targets = np.eye(len(model.languages))[labels] * (1 - smoothing) + smoothing / len(
        model.languages
    )
    temperature = min(
        np.geomspace(0.1, 10, 61),
        key=lambda value: -(targets * np.log(_softmax(logits / value) + 1e-300)).sum(),
    )
    probabilities = _softmax(logits / temperature)
    scores = probabilities.max(axis=1)
    is_correct = probabilities.argmax(axis=1) == labels
    thresholds = np.unique([0.5, *scores[scores > 0.5]])
    valid_thresholds = (
        threshold
        for threshold in thresholds
        if is_correct[scores >= threshold].sum()
        >= precision * (scores >= threshold).sum()
    )
    ngram_coverage = [model.seen[slots] @ freqs for slots, freqs in bags]
    return replace(
        model,
        output=model.output / temperature,
        min_score=float(next(valid_thresholds, 0.5)),
        # Midpoint of the 1st-percentile coverage and the coverage expected from hash collisions.
        min_familiarity=float(np.quantile(ngram_coverage, 0.01) + model.seen.mean())
        / 2,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)
