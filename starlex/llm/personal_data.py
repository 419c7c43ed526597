"""PII detection and masking with regex patterns, supplemented by a semi-Markov CRF."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, concat_ws, transform

from starlex.llm.batches import with_arrow_columns, iter_slices
from starlex.llm.columns import document_id, text_or_empty
from starlex.llm.personal_patterns import Span, find_base_spans, sort_spans, weak_labels
from starlex.llm.samples import bounded_sample, join_sampled_documents
from starlex.llm.segments import Segment, SegmentFilter, TokenBatch
from starlex.llm.semi_crf import OUTSIDE, SemiCrf, build_lattices
from starlex.scratch import store

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
# No pattern can match a text without one of these characters.
_PII_HINT_PATTERN = "[0-9@]"
_CANDIDATES_PER_STEP = 64


@dataclass(frozen=True)
class SpanModel:
    """A trained PII span detector. CRF label ``n`` (1-based) maps to ``kinds[n - 1]``."""

    kinds: tuple[str, ...]
    candidates: SegmentFilter
    crf: SemiCrf

    def predict(self, texts: pa.Array) -> list[list[Span]]:
        """Return the non-overlapping spans that the CRF predicts for each text."""
        tokens = TokenBatch(texts)
        predictions = [[] for _ in range(len(texts))]
        for lattice in build_lattices(self.candidates.propose(tokens), tokens.features):
            for arc, label in self.crf.best_path(lattice):
                if label != OUTSIDE:
                    token_start, token_end = (
                        lattice.origin + pos for pos in lattice.segments[arc]
                    )
                    row, start, end = tokens.locate((token_start, token_end))
                    predictions[row].append(Span(self.kinds[label - 1], start, end))
        return predictions

    def find(self, texts: pa.Array) -> tuple[list[list[Span]], list[list[Span]]]:
        """Return each text's base (regex) spans, and their union with the CRF predictions."""
        has_hint = pc.match_substring_regex(texts, _PII_HINT_PATTERN).to_pylist()
        base = [
            find_base_spans(text.as_py()) if hint else []
            for text, hint in zip(texts, has_hint)
        ]
        return base, [
            sort_spans([*{*matches, *preds}])
            for matches, preds in zip(base, self.predict(texts))
        ]


def fit_span_model(
    docs: DataFrame,
    spans: str | None = None,
    max_rows: int = 2_000,
    max_tokens: int = 16,
    steps: int = 4_000,
) -> SpanModel:
    """Fit a model for entities of up to ``max_tokens`` tokens on at most ``max_rows`` whole documents.

    ``spans`` names a ``SPANS_TYPE`` column of manual annotations of any kind; null marks an
    unlabelled row. If it is omitted, documents containing a digit or ``@`` are weakly labelled by
    regex patterns, which also cover the ``secret`` kind. Without training data, the model predicts
    no additional spans.
    """
    label_columns = [col(spans).cast(SPANS_TYPE).alias("spans")] if spans else []
    labelled = docs.select(document_id(), text_or_empty(), *label_columns)
    labelled = labelled.filter(
        col("spans").isNotNull() if spans else col("text").rlike(_PII_HINT_PATTERN)
    )
    sample = join_sampled_documents(
        labelled, bounded_sample(store(labelled.select("doc_id")), max_rows)
    )
    if not spans:
        sample = with_arrow_columns(
            sample, _weak_label_batch, f"spans {SPANS_TYPE}", col("text")
        )
    table = sample.toArrow().sort_by("doc_id")
    return train(
        table["text"].combine_chunks(), table["spans"].to_pylist(), max_tokens, steps
    )


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``base_spans`` (regex matches) and ``spans`` (regex matches plus model predictions).

    Both are sorted by start and then kind, and are empty for a null or empty text. Each row is
    processed independently, without deduplication.
    """

    def find_batch(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(spans, _SPANS_ARROW_TYPE) for spans in model.find(texts)]

    return with_arrow_columns(
        docs,
        find_batch,
        f"base_spans {SPANS_TYPE}, spans {SPANS_TYPE}",
        text_or_empty(),
    )


def mask_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``masked``, the text with each span replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans are merged into one mask with the first span's kind. A null text stays null.
    """

    def mask_batch(texts: pa.Array) -> list[pa.Array]:
        _, spans = model.find(texts.fill_null(""))
        return [pa.array(map(_mask_spans, texts.to_pylist(), spans), pa.string())]

    return with_arrow_columns(
        docs, mask_batch, "masked string", col("text").cast("string")
    )


def format_spans(spans: Column | str) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = transform(
        spans, lambda span: concat_ws(":", *(span[n] for n in Span._fields))
    )
    return array_join(entries, ",")


def train(
    texts: pa.Array, labels: list[list[dict]], max_tokens: int, steps: int
) -> SpanModel:
    """Fit a model to texts in memory. Labels that are incomplete or overlap no token are ignored."""
    spans = [
        [Span(**s) for s in row_labels if s and None not in s.values()]
        for row_labels in labels
    ]
    kinds = tuple(sorted({span.kind for row_spans in spans for span in row_spans}))

    def iter_batches() -> Iterator[tuple[TokenBatch, dict[Segment, int]]]:
        for batch_slice in iter_slices(texts):
            tokens = TokenBatch(texts[batch_slice])
            entities = {
                tokens.segment(row, span.start, span.end): kinds.index(span.kind) + 1
                for row, row_spans in enumerate(spans[batch_slice])
                for span in row_spans
            }
            yield tokens, {
                seg: label for seg, label in entities.items() if seg[0] < seg[1]
            }

    candidates = SegmentFilter(max_tokens)
    for tokens, entities in iter_batches():
        candidates.learn(tokens, entities)
    examples = [
        (lattice, lattice.path(entities))
        for tokens, entities in iter_batches()
        for lattice in build_lattices(
            candidates.propose(tokens), tokens.features, _CANDIDATES_PER_STEP
        )
    ]
    return SpanModel(kinds, candidates, SemiCrf.fit(examples, len(kinds), steps))


def _weak_label_batch(texts: pa.Array) -> list[pa.Array]:
    return [pa.array(map(weak_labels, texts.to_pylist()), _SPANS_ARROW_TYPE)]


def _mask_spans(text: str | None, spans: list[Span]) -> str | None:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return text and "".join([*parts, text[cursor:]])
