"""A Vamana-style proximity graph over the vectors of one shard, based on Subramanya et al. (NeurIPS 2019).

Vectors are inserted in batches. A greedy search finds candidate neighbours for each vector, and robust pruning
drops any candidate that is much closer to an already selected neighbour. This keeps the edges diverse in both
direction and length.
"""

from dataclasses import dataclass

import numpy as np

from shoptrail.llm.arrays import concat_ranges

# Padding value for the rows of node matrices.
NO_NODE = -1

BATCH_SIZE = 256

_ENTRY_NODES = 64
_IN_BATCH_NEIGHBOURS = 8


@dataclass(frozen=True)
class GraphConfig:
    """Graph construction parameters.

    Pruning keeps up to `degree` edges per node, chosen from the nodes visited by a beam search of `build_width`.
    An edge is dropped if its target is `relaxation` times closer to a selected neighbour than to the node itself.
    """

    degree: int = 32
    build_width: int = 40
    relaxation: float = 1.2


def _squared_distances(
    vectors: np.ndarray, queries: np.ndarray, nodes: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return squared distances from each query to its row of `nodes`, with infinity where `mask` is false."""
    flat_indices = np.flatnonzero(mask)
    chunk_size = 2**16 // vectors.shape[1] + 1
    rows = flat_indices // nodes.shape[1]
    targets = nodes.take(flat_indices)
    squared = np.empty(len(flat_indices), vectors.dtype)
    for start in range(0, len(flat_indices), chunk_size):
        diffs = vectors.take(targets[start : start + chunk_size], axis=0)
        diffs -= queries.take(rows[start : start + chunk_size], axis=0)
        np.einsum("ij,ij->i", diffs, diffs, out=squared[start : start + chunk_size])
    distances = np.full(nodes.shape, np.inf, vectors.dtype)
    distances.put(flat_indices, np.minimum(squared, np.finfo(squared.dtype).max))
    return distances


def _downcast_if_lossless(vectors: np.ndarray) -> np.ndarray:
    """Cast to float32 for speed if that is lossless and the squares stay well within range, else to float64."""
    magnitudes = np.abs(vectors).max(axis=1)
    if (
        1e-9 < magnitudes.min()
        and magnitudes.max() < 1e9
        and (vectors.astype(np.float32) == vectors).all()
    ):
        return vectors.astype(np.float32)
    return vectors.astype(np.float64)


class Graph:
    """A directed graph of distinct `vectors` with padded adjacency lists in `edges`.

    Every node is reachable from the entry points in `entries`.
    """

    def __init__(
        self, vectors: np.ndarray, edges: np.ndarray, entries: np.ndarray
    ) -> None:
        self.vectors = _downcast_if_lossless(vectors)
        self.edges = edges
        self.entries = entries

    @classmethod
    def build(cls, vectors: np.ndarray, config: GraphConfig) -> "Graph":
        order = np.random.default_rng(0).permutation(len(vectors)).astype(np.int32)
        # A node can accumulate up to 1.5 times `degree` edges before it is pruned again.
        graph = cls(
            vectors,
            np.full((len(order), config.degree * 3 // 2), NO_NODE, np.int32),
            order[:1],
        )
        num_inserted = 1
        while num_inserted < len(order):
            batch = order[num_inserted : num_inserted + min(num_inserted, BATCH_SIZE)]
            graph._insert(batch, config)
            num_inserted += len(batch)
            graph.entries = order[: min(num_inserted, _ENTRY_NODES)]
        graph._enter_unreached()
        return graph

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search for a batch of queries. Return the nearest nodes found and the nodes expanded for each.

        Each beam entry is bit-packed into one integer key, so a plain sort orders the beam. The key holds the high
        bits of the distance, then the 1-based node index, then a flag that is set until the node is expanded.
        """
        rows, stride = np.arange(len(queries)), len(self.vectors) + 1
        low_bits_mask = (2 << stride.bit_length()) - 1
        seen = np.zeros(len(queries) * stride, bool)
        seen[::stride] = True

        def visit_and_encode(rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            flat_indices = nodes + (rows * stride + 1)[:, None]
            is_unseen = ~seen.take(flat_indices)
            seen[flat_indices[is_unseen]] = True
            distances = _squared_distances(
                self.vectors, queries[rows], nodes, is_unseen
            ).astype(np.float64)
            return (
                distances.view(np.int64) & ~low_bits_mask | (2 * nodes + 3) * is_unseen
            )

        def decode_nodes(keys: np.ndarray) -> np.ndarray:
            return ((keys & low_bits_mask) >> 1).astype(np.int32) - 1

        entries = np.tile(np.append(self.entries, [NO_NODE] * width), (len(queries), 1))
        beams = np.sort(visit_and_encode(rows, entries))[:, :width]
        expanded = []
        while (is_unexpanded := (beams[rows] & 1).astype(bool)).any():
            is_active = is_unexpanded.any(axis=1)
            rows, best = rows[is_active], is_unexpanded[is_active].argmax(axis=1)
            beams[rows, best] -= 1
            expanded.append(np.full(len(queries), NO_NODE, np.int32))
            expanded[-1][rows] = nearest = decode_nodes(beams[rows, best])
            beams[rows] = np.sort(
                np.hstack([beams[rows], visit_and_encode(rows, self.edges[nearest])])
            )[:, :width]
        return decode_nodes(beams), np.column_stack(expanded)

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, config: GraphConfig
    ) -> None:
        """Replace the nodes' edges by repeatedly selecting the nearest candidate and dropping those it occludes."""
        points = self.vectors[nodes]
        rows = np.arange(len(nodes))
        max_candidates = min(
            (candidates != NO_NODE).sum(axis=1).max(),
            config.build_width + config.degree,
        )
        distances = _squared_distances(
            self.vectors, points, candidates, candidates != NO_NODE
        )
        order = distances.argsort(axis=1)[:, :max_candidates]
        distances = np.take_along_axis(distances, order, 1)
        candidates = np.take_along_axis(candidates, order, 1)
        is_eligible = candidates != NO_NODE
        distances[~is_eligible] = 0
        diffs = self.vectors[candidates]
        diffs -= points[:, None]
        dot_products = diffs @ diffs.transpose(0, 2, 1)
        self.edges[nodes] = NO_NODE
        for column in range(config.degree):
            selected = is_eligible.argmax(axis=1)
            self.edges[nodes, column] = np.where(
                is_eligible[rows, selected], candidates[rows, selected], NO_NODE
            )
            distances_to_selected = (
                distances
                + distances[rows, selected, None]
                - 2 * dot_products[rows, selected]
            )
            is_eligible &= config.relaxation**2 * distances_to_selected > distances
            is_eligible[rows, selected] = False

    def _insert(self, batch: np.ndarray, config: GraphConfig) -> None:
        points = self.vectors[batch]
        _, visited = self.search(points, config.build_width)
        # Nodes in this batch are not reachable by search yet, so add the nearest of them as extra candidates.
        centred = points - points.mean(axis=0)
        relative_distances = (
            np.einsum("ij,ij->i", centred, centred) - 2 * centred @ centred.T
        )
        batch_neighbours = batch[
            relative_distances.argsort(axis=1)[:, : _IN_BATCH_NEIGHBOURS + 1]
        ]
        self._prune(
            batch,
            np.hstack(
                [
                    visited,
                    np.where(
                        batch_neighbours == batch[:, None], NO_NODE, batch_neighbours
                    ),
                ]
            ),
            config,
        )
        self._link_back(batch, config)

    def _link_back(self, batch: np.ndarray, config: GraphConfig) -> None:
        """Add reverse edges for the batch, and prune the nodes whose adjacency lists overflow."""
        rows, columns = np.nonzero(self.edges[batch] != NO_NODE)
        sources = batch[rows]
        targets = self.edges[batch[rows], columns]
        is_new = ~(self.edges[targets] == sources[:, None]).any(axis=1)
        sources = sources[is_new]
        targets = targets[is_new]
        nodes, counts = np.unique(targets, return_counts=True)
        incoming = np.full((len(nodes), counts.max(initial=0)), NO_NODE, np.int32)
        incoming[np.repeat(np.arange(len(nodes)), counts), concat_ranges(0, counts)] = (
            sources[targets.argsort(kind="stable")]
        )
        candidates = -np.sort(-np.hstack([self.edges[nodes], incoming]))
        capacity = self.edges.shape[1]
        self.edges[nodes] = candidates[:, :capacity]
        overflow_rows = np.flatnonzero(
            (candidates[:, capacity:] != NO_NODE).any(axis=1)
        )
        for start in range(0, len(overflow_rows), BATCH_SIZE):
            self._prune(
                nodes[overflow_rows[start : start + BATCH_SIZE]],
                candidates[overflow_rows[start : start + BATCH_SIZE]],
                config,
            )

    def _enter_unreached(self) -> None:
        """Add entry points until every node is reachable, since pruning can remove a node's last incoming edge."""
        reached = np.append(np.zeros(len(self.vectors), bool), True)
        frontier = self.entries
        while len(frontier):
            reached[frontier] = True
            frontier = np.unique(self.edges[frontier])
            frontier = frontier[~reached[frontier]]
            if not len(frontier):
                frontier = np.flatnonzero(~reached)[:1]
                self.entries = np.append(self.entries, frontier)
