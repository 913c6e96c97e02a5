"""Vectorized, level-by-level tree traversal for blocks of binned rows."""

from functools import cached_property

import numpy as np

from riskmill.models.trees import MAX_BINS, Tree

# Up to this depth, per-node bitmasks are cheaper than per-row lookups, and a path fits in a byte.
_TOP_LEVELS = 7
_BIN_BITS = (MAX_BINS - 1).bit_length()


def pick(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return ``values[places]`` without NumPy's slower bounds check. Indices must be in range."""
    return values.take(places, 0, mode="wrap")


class SplitMaskCache(dict):
    """Cache of bitmasks keyed by (feature, last bin), with a bit set for each row that goes right.

    ``bins`` has shape (features, rows). Each mask is computed once and shared by all trees.
    """

    def __init__(self, bins: np.ndarray) -> None:
        self.bins = bins

    def __missing__(self, split: tuple[int, int]) -> np.ndarray:
        feature, last_bin = split
        self[split] = mask = np.packbits(self.bins[feature] > last_bin)
        return mask

    @cached_property
    def by_row(self) -> np.ndarray:
        """The bins flattened by data row, so reads stay in order when rows use different features."""
        return self.bins.ravel("F")

    @cached_property
    def row_starts(self) -> np.ndarray:
        """The offset of each row in ``by_row``."""
        return np.arange(0, self.bins.size, len(self.bins), np.int32)


class TreeTraversal:
    """A tree with its top-level splits and path end nodes precomputed for reuse across blocks."""

    def __init__(self, tree: Tree) -> None:
        self.tree = tree
        self.left = tree.left.astype(np.intp)
        self.levels = []
        self.node_bits = len(tree.left).bit_length()
        nodes = self.ends = np.zeros(1, np.intp)
        is_internal = ~tree.is_leaf
        while len(self.levels) < _TOP_LEVELS and len(
            positions := np.flatnonzero(is_internal[nodes])
        ):
            internal_nodes = nodes[positions]
            left_children = self.left[self.ends]
            splits = zip(
                tree.feature[internal_nodes].tolist(),
                tree.last_bin[internal_nodes].tolist(),
            )
            self.levels.append((positions, list(splits)))
            nodes = np.concatenate(
                [self.left[internal_nodes], self.left[internal_nodes] + 1]
            )
            self.ends = np.stack(
                [left_children, left_children + is_internal[self.ends]], 1
            ).ravel()

    def outputs(
        self,
        mask_cache: SplitMaskCache,
        node_values: np.ndarray,
        rows: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the ``node_values`` entry for each row's leaf, optionally only for ``rows``."""
        paths = (
            self._paths(mask_cache)
            if rows is None
            else pick(self._paths(mask_cache), rows)
        )
        if self.tree.depth <= _TOP_LEVELS:
            return pick(node_values[self.ends], paths)
        row_offsets = (
            mask_cache.row_starts if rows is None else pick(mask_cache.row_starts, rows)
        )
        packed_nodes = self._words[self.ends]
        nodes = paths
        for _ in range(_TOP_LEVELS, self.tree.depth):
            packed = pick(packed_nodes, nodes)
            packed += pick(
                mask_cache.by_row,
                row_offsets + (packed >> (self.node_bits + _BIN_BITS)),
            )
            packed >>= _BIN_BITS
            packed &= 2**self.node_bits - 1
            packed_nodes, nodes = self._words, packed
        return pick(node_values, nodes)

    def members(
        self, mask_cache: SplitMaskCache, leaves: np.ndarray, row_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows in ``row_mask`` that reach ``leaves``, and each row's index into ``leaves``.

        Supports at most 255 leaves.
        """
        leaf_slots = np.full(len(self.left), len(leaves), np.uint8)
        leaf_slots[leaves] = np.arange(len(leaves))
        leaf_slots = self.outputs(mask_cache, leaf_slots)
        rows = np.flatnonzero(row_mask & (leaf_slots < len(leaves)))
        return rows, pick(leaf_slots, rows)

    @cached_property
    def _words(self) -> np.ndarray:
        """Each node bit-packed into an integer: feature, left child and number of right-side bins.

        Adding a row's bin carries into the child field if and only if the row goes right.
        """
        packed_nodes = (
            self.tree.feature.astype(np.int64) << self.node_bits
        ) | self.left
        packed_nodes = (packed_nodes << _BIN_BITS) | (MAX_BINS - 1 - self.tree.last_bin)
        return (
            packed_nodes.astype(np.int32)
            if packed_nodes.max() < 2**31
            else packed_nodes
        )

    def _paths(self, mask_cache: SplitMaskCache) -> np.ndarray:
        num_rows = mask_cache.bins.shape[1]
        paths = np.zeros(num_rows, np.uint8)
        node_masks = np.full((1, (num_rows + 7) // 8), 255, np.uint8)
        for level, (positions, splits) in enumerate(self.levels, start=1):
            parent_masks = (
                node_masks
                if len(positions) == len(node_masks)
                else node_masks.take(positions, 0)
            )
            node_masks = np.empty((2 * len(positions), node_masks.shape[1]), np.uint8)
            left_masks = node_masks[: len(positions)]
            right_masks = node_masks[len(positions) :]
            for parent_mask, split, right_mask in zip(
                parent_masks, splits, right_masks
            ):
                np.bitwise_and(parent_mask, mask_cache[split], right_mask)
            if level < len(self.levels):
                np.bitwise_xor(parent_masks, right_masks, left_masks)
            paths += paths
            paths += np.unpackbits(np.bitwise_or.reduce(right_masks), count=num_rows)
        return paths
