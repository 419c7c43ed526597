"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling segments a text into bounded-length entities and single outside tokens. Its score sums
each entity's span-level feature weights for its type and the transitions between adjacent labels.
Viterbi decoding picks boundaries and types jointly, and forward-backward sums over all labellings.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from starlex.llm.segments import NUM_FEATURE_BUCKETS, Segment

# Label 0 marks tokens outside any entity; entity types start at 1.
OUTSIDE = 0
# One step of a lattice path: (arc index, label).
Step = tuple[int, int]


class Lattice(NamedTuple):
    """Overlapping or adjacent candidate segments, with outside tokens on both sides.

    Positions are relative to ``origin``. Candidate arcs come first, then one outside arc per token.
    """

    origin: int
    segments: list[Segment]
    features: np.ndarray

    @property
    def length(self) -> int:
        return max(end for _, end in self.segments)

    def arcs(self) -> list[Segment]:
        return [*self.segments, *((pos, pos + 1) for pos in range(self.length))]

    def path(self, entities: dict[Segment, int]) -> list[Step]:
        """Return the path labelling the given entities, ignoring any that are not candidates."""
        steps_by_start = {
            start: (arc, label)
            for arc, (start, end) in enumerate(self.segments)
            if (label := entities.get((self.origin + start, self.origin + end)))
        }
        arcs = self.arcs()
        length = self.length
        steps = []
        pos = 0
        while pos < length:
            steps.append(steps_by_start.get(pos, (len(self.segments) + pos, OUTSIDE)))
            pos = arcs[steps[-1][0]][1]
        return steps


def build_lattices(
    candidates: list[Segment],
    featurize: Callable[[Segment], list[int]],
    max_candidates: float = np.inf,
) -> Iterator[Lattice]:
    """Split sorted candidates into independent lattices at tokens that no candidate covers.

    Training also splits after ``max_candidates`` candidates to bound the cost of each step.
    """

    def make_lattice(segments: list[Segment]) -> Lattice:
        origin = segments[0][0]
        shifted = [(start - origin, end - origin) for start, end in segments]
        return Lattice(
            origin, shifted, np.array([featurize(span) for span in segments], np.int32)
        )

    group_start = max_end = 0
    for i, (start, end) in enumerate(candidates):
        if i and (start > max_end or i - group_start >= max_candidates):
            yield make_lattice(candidates[group_start:i])
            group_start = i
        max_end = max(max_end, end)
    if candidates:
        yield make_lattice(candidates[group_start:])


@dataclass(frozen=True)
class SemiCrf:
    """Semi-CRF with ``weights[slot, entity_type]`` and ``transitions[from_label, to_label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: list[tuple[Lattice, list[Step]]],
        n_types: int,
        steps: int,
        learning_rate: float = 0.3,
    ) -> "SemiCrf":
        """Fit a model by maximising the likelihood of the example paths with AdaGrad."""
        model = cls(
            np.zeros((NUM_FEATURE_BUCKETS, n_types)),
            np.zeros((n_types + 1, n_types + 1)),
        )
        weight_accum = np.ones_like(model.weights)
        transition_accum = np.ones_like(model.transitions)
        shuffled_indices = np.random.default_rng(0).permutation(len(examples))
        for i in np.resize(shuffled_indices, steps if examples else 0):
            lattice, path = examples[i]
            segment_grad, transition_grad = model.gradient(lattice, path)
            slots, inverse = np.unique(lattice.features, return_inverse=True)
            weight_grad = np.zeros((len(slots), n_types))
            np.add.at(weight_grad, inverse, segment_grad[:, None])
            weight_accum[slots] += weight_grad**2
            transition_accum += transition_grad**2
            model.weights[slots] += (
                learning_rate * weight_grad / np.sqrt(weight_accum[slots])
            )
            model.transitions[:] += (
                learning_rate * transition_grad / np.sqrt(transition_accum)
            )
        return model

    def arc_scores(self, lattice: Lattice) -> np.ndarray:
        """Return scores indexed by arc and label, with -inf for invalid combinations."""
        n_candidates = len(lattice.segments)
        scores = np.full(
            (n_candidates + lattice.length, len(self.transitions)), -np.inf
        )
        scores[:n_candidates, 1:] = self.weights[lattice.features].sum(axis=1)
        scores[n_candidates:, OUTSIDE] = 0
        return scores

    def best_path(self, lattice: Lattice) -> list[Step]:
        """Return the highest-scoring (Viterbi) path. Ties go to the longer last segment."""
        arcs = lattice.arcs()
        scores = self.arc_scores(lattice)
        best = self._at_start(lattice)
        back_arc, back_label = np.zeros((2, *best.shape), int)
        for arc in sorted(range(len(arcs)), key=arcs.__getitem__):
            start, end = arcs[arc]
            start_scores = best[start][:, None] + self.transitions
            end_scores = start_scores.max(axis=0) + scores[arc]
            improved = end_scores > best[end]
            best[end, improved], back_arc[end, improved] = end_scores[improved], arc
            back_label[end, improved] = start_scores.argmax(axis=0)[improved]
        pos = len(best) - 1
        label = (best[-1] + self.transitions[:, OUTSIDE]).argmax()
        steps = []
        while pos:
            steps.append((int(back_arc[pos, label]), int(label)))
            pos, label = arcs[back_arc[pos, label]][0], back_label[pos, label]
        return steps[::-1]

    def gradient(
        self, lattice: Lattice, path: list[Step]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return segment and transition log-likelihood gradients (observed - expected counts)."""
        arcs = lattice.arcs()
        scores = self.arc_scores(lattice)
        order = sorted(range(len(arcs)), key=arcs.__getitem__)
        potentials = self.transitions + scores[:, None]
        forward = self._at_start(lattice)
        backward = np.full_like(forward, -np.inf)
        backward[-1] = self.transitions[:, OUTSIDE]
        for arc in order:
            start, end = arcs[arc]
            incoming = np.logaddexp.reduce(
                forward[start][:, None] + potentials[arc], axis=0
            )
            forward[end] = np.logaddexp(forward[end], incoming)
        for arc in reversed(order):
            start, end = arcs[arc]
            outgoing = np.logaddexp.reduce(potentials[arc] + backward[end], axis=1)
            backward[start] = np.logaddexp(backward[start], outgoing)

        log_z, (starts, ends) = backward[0, OUTSIDE], np.transpose(arcs)
        grad = -np.exp(
            forward[starts][:, :, None] + potentials + backward[ends][:, None] - log_z
        )
        prev_label = OUTSIDE
        for arc, label in path:
            grad[arc, prev_label, label] += 1
            prev_label = label
        transition_grad = grad.sum(axis=0)
        transition_grad[:, OUTSIDE] -= np.exp(forward[-1] + backward[-1] - log_z)
        transition_grad[prev_label, OUTSIDE] += 1
        return grad.sum(axis=1)[: len(lattice.segments), 1:], transition_grad

    def _at_start(self, lattice: Lattice) -> np.ndarray:
        """Return the initial score table, indexed by position and last label."""
        scores = np.full((lattice.length + 1, len(self.transitions)), -np.inf)
        scores[0, OUTSIDE] = 0
        return scores
