"""Vectorised k-d trees over the rows of a single Spark task.

Bounding boxes around unit vectors are only used to accept or prune candidates. The remaining
candidates are checked with the exact haversine distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from kerbside.operators.proximity.sphere import (
    distance_bounds,
    haversine_miles,
    distance_lower_bound,
)

LEAF_SIZE = 12

# Maximum number of (query, node) pairs evaluated at once, to bound the memory used by a search.
_PAIRS_PER_STEP = 8_192


class SearchQueries(NamedTuple):
    """The position, time and search radius of each query, and its tree's root (-1 if none)."""

    root: np.ndarray
    radius: np.ndarray
    places: np.ndarray
    vectors: np.ndarray
    at: np.ndarray | None


class IndexItems(NamedTuple):
    """The bounding boxes to index. Each is a single position if ``places`` is set."""

    low: np.ndarray
    high: np.ndarray
    since: np.ndarray | None
    until: np.ndarray | None
    places: np.ndarray | None


class KDForest:
    """One balanced k-d tree per group, stored in flat arrays with the root nodes first.

    A node holds the rows ``order[start:start + size]``. Its children are ``left`` and ``left + 1``.
    """

    def __init__(self, group_ids: np.ndarray, axes: np.ndarray):
        self.order = np.argsort(group_ids, kind="stable")
        self.groups, size = np.unique(group_ids, return_counts=True)
        start = np.cumsum(size) - size
        levels = []
        num_nodes = 0
        while start.size:
            is_internal = size > LEAF_SIZE
            num_nodes += start.size
            left = np.where(
                is_internal, num_nodes + 2 * (np.cumsum(is_internal) - 1), -1
            )
            axis = np.zeros_like(start)
            split_value = np.zeros(start.size)
            if is_internal.any():
                axis[is_internal], split_value[is_internal] = self._sort_widest_axis(
                    axes, start[is_internal], size[is_internal]
                )
            levels.append((start, size, left, axis, split_value))
            start, size, left_size = (
                start[is_internal],
                size[is_internal],
                _left_child_size(size[is_internal]),
            )
            start = np.ravel([start, start + left_size], "F")
            size = np.ravel([left_size, size - left_size], "F")
        self.depth = len(levels)
        self.start, self.size, self.left, self.axis, self.cut = map(
            np.concatenate, zip(*levels)
        )

    def _sort_widest_axis(
        self, axes: np.ndarray, start: np.ndarray, size: np.ndarray
    ) -> tuple:
        """Sort each node's rows along its widest axis; return that axis and the split value."""
        segment_start = np.cumsum(size) - size
        node = np.repeat(np.arange(start.size), size)
        order_idx = (start - segment_start)[node] + np.arange(node.size)
        rows = self.order[order_idx]
        values = axes.take(rows, axis=1)
        low = np.minimum.reduceat(values, segment_start, axis=1)
        width = np.maximum.reduceat(values, segment_start, axis=1) - low
        axis = width.argmax(axis=0)
        offset = values[axis[node], np.arange(node.size)] - low[axis[node], node]
        scaled_offset = offset / (2 * width.max(axis=0) + np.finfo(float).tiny)[node]
        # Pack node, scaled offset and row into one integer, so a single sort orders by all three.
        row_bits = self.order.size.bit_length()
        keys = (
            (node + scaled_offset) * 2 ** (63 - row_bits - start.size.bit_length())
        ).astype(np.int64)
        self.order[order_idx] = np.sort(keys << row_bits | rows) & (2**row_bits - 1)
        return axis, axes[axis, self.order[start + _left_child_size(size)]]

    def roots(self, group_ids: np.ndarray) -> np.ndarray:
        """Return the root of each group's tree, or -1 if it has none."""
        root = np.searchsorted(self.groups, group_ids).clip(max=self.groups.size - 1)
        return np.where(self.groups[root] == group_ids, root, -1)

    def leaves(self, root: np.ndarray, axes: np.ndarray) -> np.ndarray:
        """Return the leaf whose region contains each position."""
        node = root.copy()
        while (rows := np.flatnonzero(self.left[node] >= 0)).size:
            parent = node[rows]
            node[rows] = self.left[parent] + (
                axes[self.axis[parent], rows] >= self.cut[parent]
            )
        return node

    def fold(self, reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce the last axis of ``values`` over the rows of each node."""
        ordered = values.take(np.append(self.order, 0), axis=-1)
        boundaries = np.ravel([self.start, self.start + self.size], "F")
        return np.ascontiguousarray(
            reducer.reduceat(ordered, boundaries, axis=-1)[..., ::2]
        )


class BoxIndex(KDForest):
    """A k-d forest that stores each node's bounding box and time bounds, for exact searches."""

    def __init__(self, group_ids: np.ndarray, axes: np.ndarray, items: IndexItems):
        super().__init__(group_ids, axes)
        self.box = self.fold(np.minimum, items.low), self.fold(np.maximum, items.high)
        self.first_row = self.fold(np.minimum, np.arange(group_ids.size))
        if items.since is not None:
            self.any_times = self.fold(np.minimum, items.since), self.fold(
                np.maximum, items.until
            )
            self.all_times = self.fold(np.maximum, items.since), self.fold(
                np.minimum, items.until
            )
        self.is_pile = np.zeros(self.size.size, bool)
        if items.places is not None:
            self.pile_places = self.fold(np.minimum, items.places)
            self.is_pile = (
                self.pile_places == self.fold(np.maximum, items.places)
            ).all((0, 1))
            items = items._replace(low=None, high=None)

        # Copy each leaf's items into a fixed-width block, padded with its first item.
        is_leaf = self.left < 0
        offsets = np.arange(self.size[is_leaf].max())
        self.block = np.cumsum(is_leaf) - 1
        self.is_item = offsets < self.size[is_leaf, None]
        self.rows = self.order[self.start[is_leaf, None] + offsets * self.is_item]
        self.items = IndexItems(
            *(field if field is None else field.take(self.rows, -1) for field in items)
        )

    def nearest(
        self, queries: SearchQueries, k: int, share: float = 0, slack_miles: float = 0
    ) -> tuple:
        """Return the miles and row indices of the ``k`` nearest items within each query's radius.

        Both arrays have shape (queries, k), and row -1 means no match. Ties are broken by row
        order. All queries traverse their trees depth first, in lockstep. Once a query has ``k``
        items, it prunes nodes that are not closer by the relative tolerance ``share`` plus the
        absolute tolerance ``slack_miles``.
        """
        num_queries = queries.root.size
        threshold = _to_sort_keys(queries.radius, np.inf)
        top_k = np.repeat(threshold[:, None], k, axis=1)
        # In both arrays, entry ``level * num_queries + query`` is one level of that query's stack.
        stack = np.tile(queries.root, self.depth + 1)
        stack_bounds = np.zeros(stack.size, complex)
        active = stack_top = np.flatnonzero(queries.root >= 0)
        while active.size:
            candidate_idx = np.flatnonzero(
                stack_bounds.take(stack_top) < threshold.take(active)
            )
            node = stack.take(stack_top.take(candidate_idx))
            left = self.left.take(node)
            stack_top = stack_top - num_queries
            if (leaf_idx := np.flatnonzero(left < 0)).size:
                query_idx = active.take(candidate_idx.take(leaf_idx))
                block = self.block.take(node.take(leaf_idx))
                miles = self._scan(queries, query_idx, block)
                update_idx = np.flatnonzero(
                    (miles <= top_k.real[query_idx, -1:]).any(axis=1)
                )
                query_idx = query_idx[update_idx]
                new_keys = _to_sort_keys(
                    miles[update_idx], self.rows[block[update_idx]]
                )
                merged = np.hstack([top_k[query_idx], new_keys])
                merged.sort(axis=1)
                top_k[query_idx], kth_key = merged[:, :k], merged[:, k - 1]
                adjusted_key = _to_sort_keys(
                    (kth_key.real - slack_miles) / (1 + share), kth_key.imag
                )
                threshold[query_idx] = np.where(
                    kth_key.imag < np.inf, adjusted_key, kth_key
                )
            if (internal_idx := np.flatnonzero(left >= 0)).size:
                expand_idx = candidate_idx.take(internal_idx)
                children = left.take(internal_idx) + np.arange(2)[:, None]
                child_bounds = self._floor(queries, active.take(expand_idx), children)
                left_on_top = child_bounds[0] <= child_bounds[1]
                stack_idx = stack_top.take(expand_idx) + num_queries * (
                    1 + np.stack([left_on_top, ~left_on_top])
                )
                stack[stack_idx], stack_bounds[stack_idx] = children, child_bounds
                stack_top[expand_idx] += 2 * num_queries
            active = active[stack_top >= 0]
            stack_top = stack_top[stack_top >= 0]
        return top_k.real, np.where(top_k.imag < np.inf, top_k.imag, -1).astype(int)

    def within(self, queries: SearchQueries) -> tuple:
        """Return (query, row, miles) for items within radius, sorted by query, miles and row."""
        chunks = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for query_idx, node, _ in self._cover(queries, whole_nodes=False):
            block = self.block[node]
            miles = self._scan(queries, query_idx, block)
            pair_idx, offset = np.nonzero(
                (miles <= queries.radius[query_idx, None]) & (miles < np.inf)
            )
            chunks.append(
                (
                    query_idx[pair_idx],
                    self.rows[block[pair_idx], offset],
                    miles[pair_idx, offset],
                )
            )
        query_idx, rows, miles = map(np.concatenate, zip(*chunks))
        order = np.lexsort((rows, miles, query_idx))
        return query_idx[order], rows[order], miles[order]

    def totals(self, queries: SearchQueries, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, of shape (columns, items), over items within each query's finite radius.

        Fully contained nodes use precomputed sums, so only leaves on the boundary are scanned.
        """
        node_sums = self.fold(np.add, values)
        block_values = values.take(self.rows, axis=1)
        sums = np.zeros((len(values), queries.root.size))
        for query_idx, node, is_contained in self._cover(queries, whole_nodes=True):
            if is_contained:
                partial_sums = node_sums.take(node, axis=1)
            else:
                block = self.block.take(node)
                in_radius = (
                    self._scan(queries, query_idx, block)
                    <= queries.radius[query_idx, None]
                )
                partial_sums = np.einsum(
                    "vpw,pw->vp", block_values.take(block, 1), in_radius.astype(float)
                )
            for column, partial_sum in zip(sums, partial_sums):
                np.add.at(column, query_idx, partial_sum)
        return sums

    def _cover(self, queries: SearchQueries, whole_nodes: bool) -> Iterator[tuple]:
        """Yield (query indices, nodes, is_contained) for leaves that may overlap the search radius.

        With ``whole_nodes``, fully contained nodes are yielded without descending to their leaves.
        """
        query_idx = np.flatnonzero(queries.root >= 0)
        stack = [(query_idx, queries.root[query_idx])]
        while stack:
            query_idx, node = stack.pop()
            if query_idx.size > _PAIRS_PER_STEP:
                stack += zip(np.array_split(query_idx, 2), np.array_split(node, 2))
                continue
            radius = queries.radius.take(query_idx)
            box = (corner.take(node, -1) for corner in self.box)
            min_miles, max_miles = distance_bounds(
                queries.vectors.take(query_idx, -1), *box
            )
            overlaps = min_miles <= radius
            if queries.at is not None:
                overlaps &= _is_valid_at(queries.at[query_idx], self.any_times, node)
            if whole_nodes:
                is_contained = overlaps & (max_miles <= radius)
                if queries.at is not None:
                    is_contained &= _is_valid_at(
                        queries.at[query_idx], self.all_times, node
                    )
                yield query_idx[is_contained], node[is_contained], True
                overlaps &= ~is_contained
            left = self.left.take(node)
            if (leaf_idx := np.flatnonzero(overlaps & (left < 0))).size:
                yield query_idx[leaf_idx], node[leaf_idx], False
            if (internal_idx := np.flatnonzero(overlaps & (left >= 0))).size:
                children = np.ravel([left[internal_idx], left[internal_idx] + 1], "F")
                stack.append((query_idx[internal_idx].repeat(2), children))

    def _floor(
        self, queries: SearchQueries, query_idx: np.ndarray, node: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on (miles, row) for each node. ``node`` has one column per query.

        The bound is exact for nodes of co-located items, so only their first rows are visited.
        """
        box = (corner.take(node, -1) for corner in self.box)
        miles = distance_lower_bound(queries.vectors.take(query_idx[None], -1), *box)
        child_idx, pair_idx = np.nonzero(self.is_pile.take(node))
        if pair_idx.size:
            shared_coords = self.pile_places.take(node[child_idx, pair_idx], -1)
            miles[child_idx, pair_idx] = haversine_miles(
                queries.places.take(query_idx[pair_idx], -1), shared_coords
            )
        if queries.at is not None:
            miles[~_is_valid_at(queries.at[query_idx], self.any_times, node)] = np.inf
        return _to_sort_keys(miles, self.first_row.take(node))

    def _scan(
        self, queries: SearchQueries, query_idx: np.ndarray, block: np.ndarray
    ) -> np.ndarray:
        """Return the distance in miles from each query to the items in its block.

        Padding and items that are not valid at the query time get an infinite distance.
        """
        items = self.items
        is_valid = self.is_item.take(block, 0)
        query_idx = query_idx[:, None]
        if items.places is None:
            box = items.low.take(block, 2), items.high.take(block, 2)
            miles = distance_lower_bound(queries.vectors.take(query_idx, -1), *box)
        else:
            miles = haversine_miles(
                queries.places.take(query_idx, -1), items.places.take(block, 2)
            )
        if queries.at is not None:
            is_valid &= _is_valid_at(
                queries.at[query_idx], (items.since, items.until), block
            )
        return np.where(is_valid, miles, np.inf)


def _left_child_size(size: np.ndarray) -> np.ndarray:
    """Return about half of ``size``, rounded so that every leaf but a tree's last is full."""
    return (size + LEAF_SIZE - 1) // (2 * LEAF_SIZE) * LEAF_SIZE


def _is_valid_at(
    at: np.ndarray, intervals: tuple[np.ndarray, np.ndarray], indices: np.ndarray
):
    valid_from, valid_to = intervals
    return (valid_from.take(indices, 0) <= at) & (at <= valid_to.take(indices, 0))


def _to_sort_keys(miles: np.ndarray, rows: np.ndarray | float) -> np.ndarray:
    """Encode (miles, row) pairs as complex numbers, which NumPy orders lexicographically."""
    keys = np.empty(miles.shape, complex)
    keys.real, keys.imag = miles, np.where(miles < np.inf, rows, np.inf)
    return keys
