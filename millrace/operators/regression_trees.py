"""A regression tree that grows by several levels for each pass over the data.

Single-feature histograms determine a node's best split. The joint histograms of all feature pairs
also contain the histograms of both children, whichever split is chosen, and those of all triples
contain the grandchildren's. The splits are the same as with one pass per level.

Thousands of short tasks run this module, so it imports only numpy.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import combinations, groupby

import numpy as np

# Caps a task's histograms at 2 MB in a multi-level pass. Does not affect the splits.
_MOST_SLOTS = 2**17

# Maps feature indices to row counts and residual sums, indexed by open node and each feature's bin.
Histograms = dict[tuple[int, ...], np.ndarray]


@dataclass(frozen=True)
class Feature:
    """A feature's ascending values, one per bin, and its cardinality if it is categorical."""

    values: list[float]
    categories: int | None = None

    def bins_of(self, raw_values: np.ndarray) -> np.ndarray:
        """Map each value to its nearest bin, or to -1 for an unknown category."""
        values = np.array(self.values, float)
        bins = np.searchsorted((values[:-1] + values[1:]) / 2, raw_values)
        return (
            np.where(values[bins] == raw_values, bins, -1) if self.categories else bins
        )


@dataclass(frozen=True)
class Tally:
    """Sparse, concatenated histograms. Deep nodes leave most slots empty, costing one bit each."""

    filled: np.ndarray
    counts: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, sums: np.ndarray) -> "Tally":
        """Build a tally from dense arrays, keeping only the non-empty slots."""
        is_filled = counts > 0
        slots = np.flatnonzero(is_filled)
        return cls(
            np.packbits(is_filled), narrowed(counts[slots].astype(int)), sums[slots]
        )

    def totals(self, *others: "Tally") -> np.ndarray:
        """Return dense row counts and residual sums, summed over this tally and ``others``."""
        totals = np.zeros((2, 8 * len(self.filled)))
        for tally in self, *others:
            slots = np.flatnonzero(np.unpackbits(tally.filled).view(bool))
            np.add.at(totals[0], slots, tally.counts.astype(float))
            np.add.at(totals[1], slots, tally.sums)
        return totals

    def __add__(self, other: "Tally") -> "Tally":
        return Tally.of(*self.totals(other))


@dataclass(frozen=True)
class CompactTree:
    """A quarter-size tree with only the fields tasks need. ``goes_right`` has one bit per bin."""

    depth: int
    feature: np.ndarray
    left: np.ndarray
    goes_right: np.ndarray
    means: np.ndarray

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf mean for each cell. ``bins`` has one row per feature."""
        return self.means.take(self.nodes_of(bins))

    def nodes_of(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf ID for each cell. As in Spark ML, an unknown category goes right."""
        cell_count = bins.shape[1]
        left = self.left.astype(int)
        transitions = np.empty((len(left), 8 * self.goes_right.shape[1] + 1), int)
        transitions[:, :-1] = left[:, None] + np.unpackbits(self.goes_right, axis=1)
        # With flat indexing, a node's bin -1 is the last entry of the previous row.
        transitions[:, -1] = np.roll(left + (left != np.arange(len(left))), -1)
        cell_ids = np.arange(cell_count)
        feature_offsets = self.feature.astype(int) * cell_count
        node_ids = transitions.take(bins[self.feature[0]])
        for _ in range(1, self.depth):
            flat_indices = feature_offsets.take(node_ids, mode="wrap")
            flat_indices += cell_ids
            node_ids *= transitions.shape[1]
            node_ids += bins.take(flat_indices, mode="wrap")
            node_ids = transitions.take(node_ids, mode="wrap", out=flat_indices)
        return node_ids


class Tree:
    """A tree stored in level order. Nodes from ``first_open`` on are open: they may still split.

    A node's children are ``left`` and ``left + 1``. A leaf's ``left`` points to itself.
    """

    def __init__(self, features: Sequence[Feature]):
        self.features = features
        self.sizes = [len(feature.values) for feature in features]
        stat_fields = [("rows", "f8"), ("mean", "f8"), ("gain", "f8")]
        split_fields = [
            ("feature", "i8"),
            ("left", "i8"),
            ("goes_right", "?", (max(self.sizes),)),
        ]
        self.nodes = np.zeros(1, stat_fields + split_fields)
        self.depth = self.first_open = 0

    @property
    def open_count(self) -> int:
        """The number of nodes that may still be split."""
        return len(self.nodes) - self.first_open

    def levels_of_next_pass(self, max_depth: int) -> int:
        """Return the number of levels the next pass can add, or 0 if the tree is complete."""
        levels = min(max_depth - self.depth, len(self.sizes)) if self.open_count else 0
        while (
            levels > 1
            and sum(map(math.prod, self._shapes(levels).values())) > _MOST_SLOTS
        ):
            levels -= 1
        return levels

    def routes(self) -> CompactTree:
        """Return a compact snapshot of the tree to send to tasks."""
        feature = narrowed(self.nodes["feature"])
        left = narrowed(self.nodes["left"])
        goes_right = np.packbits(self.nodes["goes_right"], axis=1)
        return CompactTree(
            self.depth, feature, left, goes_right, self.nodes["mean"].copy()
        )

    def next_pass(self, levels: int) -> "Pass":
        """Describe the histograms that tasks must compute to grow the tree by ``levels``."""
        return Pass(self.routes(), self.first_open, self.sizes, self._shapes(levels))

    def grow(
        self,
        totals: np.ndarray,
        levels: int,
        min_child_rows: int,
        feature_fraction: float,
        rng: np.random.Generator,
    ) -> None:
        """Add levels from the aggregated histograms, sampling candidate features for each split."""
        shapes = self._shapes(levels)
        parts = np.split(
            totals, np.cumsum([math.prod(shape) for shape in shapes.values()]), axis=1
        )
        histograms = {
            group: part.reshape(2, *shapes[group]) for group, part in zip(shapes, parts)
        }
        for remaining in reversed(range(levels)):
            ranks = rng.random((self.open_count, len(self.sizes))).argsort(axis=1)
            feature_mask = ranks < math.ceil(feature_fraction * len(self.sizes))
            parents = self._split_open_nodes(
                histograms, feature_mask, max(min_child_rows, 1)
            )
            if not (remaining and self.open_count):
                return
            histograms = {
                group: self._of_children(histograms, parents, group)
                for group in self._shapes(remaining)
            }

    def saved_nodes(self) -> Iterator[tuple]:
        """Yield the nodes in Spark ML's format. Splits need no sums of squares, so those are NaN."""
        for node_id, (rows, mean, gain, index, left, goes_right) in enumerate(
            self.nodes.tolist()
        ):
            statistics = (
                node_id,
                mean,
                math.nan,
                [rows, rows * mean, math.nan],
                int(rows),
            )
            if left == node_id:
                yield *statistics, -1.0, -1, -1, (-1, [], -1)
                continue
            feature = self.features[index]
            split = [
                float(value)
                for value, right in zip(feature.values, goes_right)
                if not right
            ]
            if not feature.categories:
                split = [(split[-1] + feature.values[len(split)]) / 2]
            yield *statistics, gain, left, left + 1, (
                index,
                split,
                feature.categories or -1,
            )

    def _shapes(self, levels: int) -> dict[tuple[int, ...], tuple[int, ...]]:
        groups = combinations(range(len(self.sizes)), levels)
        return {
            group: (self.open_count, *(self.sizes[i] for i in group))
            for group in groups
        }

    def _split_open_nodes(
        self, histograms: Histograms, feature_mask: np.ndarray, min_child_rows: int
    ) -> np.ndarray:
        """Apply each open node's best variance-reducing split, if any. Return all nodes tried."""
        nodes = self.nodes[self.first_open :]
        node_idx = np.arange(self.open_count)
        best_child_totals = np.zeros((2, len(nodes), 2))
        for i, feature in enumerate(self.features):
            group = _find_covering_key(histograms, i)
            totals = np.einsum(histograms[group], [..., *group], [..., i])
            ranks = np.arange(self.sizes[i])
            if feature.categories:
                order = np.where(totals[0] > 0, _mean(totals), np.inf).argsort(
                    kind="stable"
                )
                totals = totals[:, node_idx[:, None], order]
                ranks = order.argsort()
            left = totals.cumsum(axis=2)
            right = left[:, :, -1:] - left
            counts = np.maximum(left[0, :, -1:], 1)
            nodes["rows"], nodes["mean"] = left[0, :, -1], _mean(left[:, :, -1])

            gains = (
                (left[0] / counts)
                * (right[0] / counts)
                * (_mean(left) - _mean(right)) ** 2
            )
            gains[np.minimum(left[0], right[0]) < min_child_rows] = 0
            splits = gains.argmax(axis=1)

            better = np.flatnonzero(
                feature_mask[:, i] & (gains[node_idx, splits] > nodes["gain"])
            )
            nodes["gain"][better], nodes["feature"][better] = (
                gains[better, splits[better]],
                i,
            )
            nodes["goes_right"][better, : self.sizes[i]] = (ranks > splits[:, None])[
                better
            ]
            for side, side_totals in enumerate((left, right)):
                best_child_totals[:, better, side] = side_totals[
                    :, better, splits[better]
                ]

        is_split = nodes["gain"] > 0
        totals = best_child_totals[:, is_split].reshape(2, -1)
        children = np.zeros(totals.shape[1], nodes.dtype)
        children["rows"], children["mean"] = totals[0], _mean(totals)
        children["left"] = len(self.nodes) + np.arange(len(children))
        nodes["left"][is_split] = children["left"][::2]
        self.first_open, self.depth = len(self.nodes), self.depth + 1
        self.nodes = np.concatenate([self.nodes, children])
        return nodes

    def _of_children(
        self, histograms: Histograms, parents: np.ndarray, group: tuple[int, ...]
    ) -> np.ndarray:
        """Derive child histograms for ``group`` from parent histograms with one more feature."""
        split_idx = np.flatnonzero(parents["gain"] > 0)
        shape = [self.sizes[i] for i in group]
        side_axis = len(self.sizes)
        features = parents["feature"][split_idx]
        children = np.empty((2, len(split_idx), 2, *shape))
        for feature in set(features.tolist()):
            key = _find_covering_key(histograms, feature, *group)
            parent_idx = split_idx[features == feature]
            goes_right = parents["goes_right"][parent_idx, : self.sizes[feature]]
            children[:, features == feature] = np.einsum(
                histograms[key][:, parent_idx],
                [..., *key],
                np.stack([~goes_right, goes_right], axis=1).astype(float),
                [..., side_axis, feature],
                [..., side_axis, *group],
            )
        return children.reshape(2, -1, *shape)


@dataclass(frozen=True)
class Sample:
    """The bins, row counts and residual sums of the cells sampled from a block for one tree."""

    bins: np.ndarray
    counts: np.ndarray
    sums: np.ndarray


@dataclass(frozen=True)
class Pass:
    """The histograms to compute in one pass, with their shapes keyed by feature indices."""

    routes: CompactTree
    first_open: int
    sizes: list[int]
    shapes: dict[tuple[int, ...], tuple[int, ...]]

    def tally(self, sample: Sample) -> Tally:
        """Build histograms over the sampled cells that fall in open nodes."""
        nodes = self.routes.nodes_of(sample.bins) - self.first_open
        arrays = nodes, sample.bins, sample.counts.astype(float), sample.sums
        if nodes.min(initial=0) < 0:
            active_cells = np.flatnonzero(nodes >= 0)
            arrays = [array.take(active_cells, axis=-1) for array in arrays]
        nodes, bins, counts, sums = arrays

        # Pack each count and sum into a complex number to accumulate both in one operation.
        pairs = np.stack([counts, sums], axis=1).ravel().view(complex)
        totals = np.zeros(sum(map(math.prod, self.shapes.values())), complex)
        offset = 0
        nodes = nodes.astype(np.min_scalar_type(len(totals)))
        for prefix, groups in groupby(self.shapes, key=lambda group: group[:-1]):
            prefix_idx = nodes
            for feature in prefix:
                prefix_idx = prefix_idx * self.sizes[feature] + bins[feature]
            for group in groups:
                slots = prefix_idx * self.sizes[group[-1]] + bins[group[-1]]
                np.add.at(totals[offset:], slots.astype(int), pairs)
                offset += math.prod(self.shapes[group])
        return Tally.of(totals.real, totals.imag)


WeightedCompactTrees = Sequence[tuple[float, CompactTree]]


@dataclass(frozen=True)
class Block:
    """One partition's cells: their bins, labels (at the offsets in ``starts``) and predictions."""

    number: int
    bins: np.ndarray
    starts: np.ndarray
    labels: np.ndarray
    predictions: np.ndarray | float = 0.0

    def after(self, trees: WeightedCompactTrees) -> "Block":
        """Return a copy with the weighted output of ``trees`` added to its predictions."""
        updates = (weight * tree.predict(self.bins) for weight, tree in trees)
        return replace(self, predictions=sum(updates, self.predictions))

    def draw(self, share: float, seed: int) -> np.ndarray:
        """Sample rows with probability ``share`` and return each cell's count and residual sum."""
        rng = np.random.default_rng([seed, self.number])
        is_sampled = rng.random(len(self.labels), np.float32) < share
        counts = np.add.reduceat(is_sampled, self.starts, dtype=np.int32)
        sums = np.add.reduceat(self.labels * is_sampled, self.starts, dtype=float)
        return np.stack([counts, sums - counts * self.predictions])

    def sample(self, trees: WeightedCompactTrees, share: float, seed: int) -> Sample:
        """Return the cells with sampled rows and their residuals after also applying ``trees``."""
        counts, sums = self.after(trees).draw(share, seed)
        idx = np.flatnonzero(counts > 0)
        return Sample(
            self.bins.take(idx, axis=1), narrowed(counts[idx].astype(int)), sums[idx]
        )


def narrowed(numbers: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest safe dtype, since every pass reads them."""
    can_downcast = numbers.dtype.kind == "i" and numbers.min(initial=0) >= 0
    return (
        numbers.astype(np.min_scalar_type(numbers.max(initial=0)))
        if can_downcast
        else numbers
    )


def _find_covering_key(histograms: Histograms, *features: int) -> tuple[int, ...]:
    return next(filter(set(features).issubset, histograms))


def _mean(totals: np.ndarray) -> np.ndarray:
    return totals[1] / np.maximum(totals[0], 1)
