"""Exact token counts for every prefix of a text, computed by dynamic programming.

Dropping the last token of a BPE encoding leaves the encoding of the shorter text. The last token of
a prefix is therefore the unique vocabulary entry that ends there and can follow the preceding
token, and the prefix has one more token than the text before that entry. Once the counts are
stored, truncation and token budget queries are lookups. Counts are not monotonic: they can decrease
as a prefix grows, when a character completes a word.
"""

import json
from array import array
from functools import cached_property
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    get,
    least,
    lit,
    size,
    substring,
    transform,
    when,
)

from starlex.llm.batches import with_arrow_columns, to_lists
from starlex.llm.byte_pairs import BytePairEncoder, PreTokenizedBatch, bytes_to_symbols
from starlex.llm.columns import text_or_empty
from starlex.llm.subwords import UNIT_SLICE_SIZE, MergeOrder, TokenPairCache, UnitCache


def with_prefix_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``prefix_counts``, whose n-th entry is the token count of the first n characters.

    Each count matches encoding the prefix on its own, without added special tokens. A null or
    empty text gives an empty array. Each row is processed independently, without deduplication.
    """
    counter = PrefixCounter(tokenizer_path)
    return with_arrow_columns(
        docs,
        lambda texts: [counter.count(texts)],
        "prefix_counts array<int>",
        text_or_empty(),
        slice_size=UNIT_SLICE_SIZE,
    )


def prefix_token_count(num_chars: Column | int) -> Column:
    """Return the token count of the first ``num_chars`` characters, or of the full text if shorter."""
    last_index = least(lit(num_chars), size("prefix_counts")).cast("int") - 1
    return coalesce(get("prefix_counts", last_index), lit(0)).cast("bigint")


def total_token_count() -> Column:
    return prefix_token_count(size("prefix_counts"))


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length in characters of the longest prefix with at most ``budget`` tokens."""
    text_length = size("prefix_counts")
    valid_lengths = transform(
        "prefix_counts", lambda count, n: when(count <= budget, n + 1)
    )
    max_length = when(total_token_count() <= budget, text_length).otherwise(
        array_max(valid_lengths)
    )
    return coalesce(max_length, lit(0))


def truncate_to_tokens(budget: Column | int) -> Column:
    """Return the longest prefix of ``text`` with at most ``budget`` tokens."""
    return substring(text_or_empty(), lit(1), max_prefix_length(budget))


class PrefixCounter:
    """Computes prefix counts once per distinct pre-token and accumulates them over each text."""

    def __init__(self, tokenizer_path: str):
        self._encoder = BytePairEncoder(tokenizer_path)
        model = json.loads(self._encoder.tokenizer.to_str())["model"]
        ranks = {" ".join(pair): rank for rank, pair in enumerate(model["merges"])}
        order = MergeOrder(lambda left, right: ranks.get(f"{left} {right}", inf))
        self._may_follow = TokenPairCache(order.may_follow)
        self._steps = UnitCache(self._unit_steps, np.int16)

    @cached_property
    def _vocabulary(self) -> ahocorasick.Automaton:
        """An automaton that finds all tokens in a text, ordered by end position, then longest first."""
        automaton = ahocorasick.Automaton()
        for token in self._encoder.tokenizer.get_vocab(with_added_tokens=False):
            automaton.add_word(
                token, (token, len(token), self._may_follow.table(token))
            )
        automaton.make_automaton()
        return automaton

    def count(self, texts: pa.Array) -> pa.ListArray:
        batch = self._encoder.split(texts)
        bounds = batch.characters.bounds
        totals = self._running_totals(batch)
        counts = totals[1:] - np.repeat(totals[bounds[:-1]], np.diff(bounds))
        if len(ends := batch.unsettled):
            # These prefixes split differently from the full text, but only in the last two pre-tokens.
            text_starts = bounds[np.searchsorted(bounds, ends) - 1]
            pre_token_starts = batch.edges[
                np.maximum(np.searchsorted(batch.edges, ends) - 2, 0)
            ]
            starts = np.maximum(pre_token_starts, text_starts)
            joined = batch.characters.joined
            tails = self._encoder.split(
                pa.array([joined[a:b] for a, b in zip(starts, ends)])
            )
            tail_counts = np.diff(self._running_totals(tails)[tails.characters.bounds])
            counts[ends - 1] = totals[starts] - totals[text_starts] + tail_counts
        return to_lists(counts, bounds)

    def _running_totals(self, batch: PreTokenizedBatch) -> np.ndarray:
        deltas, _ = self._steps(batch.cells())
        totals = np.zeros(len(deltas) + 1, np.int32)
        np.cumsum(deltas, dtype=np.int32, out=totals[1:])
        return totals

    def _unit_steps(self, pre_token: bytes) -> bytes:
        """Return the token count delta for each character of a pre-token, packed as int16."""
        if pre_token in self._encoder.specials:
            return array("h", [0] * (len(pre_token.decode()) - 1) + [1]).tobytes()
        last_tokens, counts, resolved_end = [""], [0], -1
        for end, (token, length, may_follow) in self._vocabulary.iter(
            bytes_to_symbols(pre_token)
        ):
            if end > resolved_end:
                start = end + 1 - length
                try:
                    is_valid_pair = may_follow[last_tokens[start]]
                except KeyError:
                    is_valid_pair = self._may_follow.learn(last_tokens[start], token)
                if is_valid_pair:
                    last_tokens.append(token)
                    counts.append(counts[start] + 1)
                    resolved_end = end
        if not pre_token.isascii():
            counts = [
                count
                for count, byte in zip(counts, pre_token + b" ")
                if byte & 0xC0 != 0x80
            ]
        return array("h", map(int.__sub__, counts[1:], counts)).tobytes()
