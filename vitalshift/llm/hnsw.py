"""A hierarchical navigable small-world graph (Malkov and Yashunin, 2018) over one shard of unit vectors.

Queries and insertions are processed in batches so that the work can be vectorized.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

DEGREE = 32
BUILD_BEAM_WIDTH = 48

_LAYER_RATIO = 16
_INSERT_BATCH_SIZE = 512
_QUERY_BATCH_SIZE = 256

# A beam entry is a sortable int64 that packs the distance, the node, and a low bit set until the node is expanded.
_EMPTY_ENTRY = np.int64(0x7F800000) << 32


@dataclass
class Hnsw:
    """An HNSW index over ``vectors``, which must be in random order.

    ``layers`` are ordered top to bottom, and each holds a prefix of the nodes. Row ``i`` of a layer
    lists the neighbours of node ``i``; unused slots are padded with ``i`` itself.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(
        cls,
        vectors: np.ndarray,
        duplicate_threshold: float,
        degree: int = DEGREE,
        beam_width: int = BUILD_BEAM_WIDTH,
    ) -> "Hnsw":
        """Build an index over ``vectors``.

        Neighbours more similar to each other than ``duplicate_threshold`` are pruned, so that a search
        does not get stuck among near-duplicates.
        """
        num_nodes = len(vectors)
        adjacency = np.repeat(
            np.arange(num_nodes, dtype=np.int32)[:, None], degree, axis=1
        )
        graph, num_inserted = cls(vectors, [adjacency]), 1
        layer_sizes = [
            num_nodes // _LAYER_RATIO**level
            for level in reversed(range(num_nodes.bit_length()))
        ]
        for size in (size for size in layer_sizes if size > 1):
            while num_inserted < size:
                batch = np.arange(
                    num_inserted,
                    min(size, 2 * num_inserted, num_inserted + _INSERT_BATCH_SIZE),
                )
                graph._insert(batch, beam_width, duplicate_threshold)
                num_inserted += len(batch)
            if size < num_nodes:
                graph.layers.insert(-1, adjacency[:size].copy())
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int, top_k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``top_k`` approximate nearest neighbours of each query and their cosine similarities.

        Missing results have a similarity of negative infinity. A beam as wide as the graph includes every
        node, so the search is exact.
        """
        beam_width = min(beam_width, len(self.vectors))
        results = []
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE]
            if beam_width == len(self.vectors):
                entries = np.sort(
                    _pack_entries(batch @ self.vectors.T, np.arange(beam_width))
                )
            else:
                entries = self._descend(batch, beam_width)
            results.append(entries[:, :top_k].copy())
        return _unpack_nodes(np.vstack(results)), _unpack_cosines(np.vstack(results))

    def _descend(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        entries = _pack_entries(queries @ self.vectors[:1].T, 0)
        for adjacency in self.layers:
            entries = self._walk(
                adjacency,
                queries,
                entries[:, 0] | 1,
                beam_width if adjacency is self.layers[-1] else 1,
            )
        return entries

    @cached_property
    def _seen(self) -> np.ndarray:
        """Reusable visited flags per batched query and node. A search clears only those it set, avoiding a full reset."""
        return np.zeros(
            max(_INSERT_BATCH_SIZE, _QUERY_BATCH_SIZE) * len(self.vectors), bool
        )

    def _walk(
        self,
        adjacency: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run a beam search on one layer, expanding each beam's nearest unexpanded node until none remain."""
        entries = np.full((len(queries), beam_width), _EMPTY_ENTRY)
        entries[:, 0] = entry_points
        visited = self._seen
        to_reset = [
            np.arange(len(queries)) * len(adjacency) + _unpack_nodes(entry_points)
        ]
        visited[to_reset[0]] = True
        while len(
            active := np.flatnonzero(
                (unexpanded := (entries & 1).astype(bool)).any(axis=1)
            )
        ):
            nearest = unexpanded.argmax(axis=1)[active]
            entries[active, nearest] -= 1
            neighbours = adjacency[_unpack_nodes(entries[active, nearest])]
            cosines = (
                self.vectors.take(neighbours, axis=0) @ queries[active, :, None]
            )[:, :, 0]
            visited_idx = neighbours + (active * len(adjacency))[:, None]
            new_entries = np.where(
                visited[visited_idx], _EMPTY_ENTRY, _pack_entries(cosines, neighbours)
            )
            visited[visited_idx] = True
            to_reset.append(visited_idx.ravel())
            entries[active] = np.sort(np.hstack([entries[active], new_entries]))[
                :, :beam_width
            ]
        visited[np.concatenate(to_reset)] = False
        return entries

    def _insert(
        self, batch: np.ndarray, beam_width: int, duplicate_threshold: float
    ) -> None:
        adjacency = self.layers[-1]
        vectors = self.vectors[batch]
        degree = adjacency.shape[1]
        entries = np.hstack(
            [
                self._descend(vectors, beam_width),
                _pack_entries(vectors @ vectors.T, batch),
            ]
        )
        nearest = np.sort(entries)[:, : beam_width + 1]
        selected = self._diverse(
            batch,
            np.where(nearest < _EMPTY_ENTRY, _unpack_nodes(nearest), batch[:, None]),
            duplicate_threshold,
        )
        selected = selected[:, : degree // 2]
        adjacency[batch, : selected.shape[1]] = selected

        # Add reverse edges, using as many rounds as each neighbour needs to consider every node that selected it.
        order = np.argsort(selected, axis=None, kind="stable")
        targets = selected.ravel()[order]
        sources = batch[order // selected.shape[1]]
        is_new = (targets != sources) & (adjacency[targets] != sources[:, None]).all(
            axis=1
        )
        targets = targets[is_new]
        sources = sources[is_new]
        rounds, slots = np.divmod(
            np.arange(len(targets)) - np.searchsorted(targets, targets), degree // 4
        )
        for round_idx in range(rounds.max(initial=-1) + 1):
            nodes, rows = np.unique(targets[rounds == round_idx], return_inverse=True)
            candidates = np.hstack(
                [adjacency[nodes], np.repeat(nodes[:, None], degree // 4, axis=1)]
            )
            candidates[rows, degree + slots[rounds == round_idx]] = sources[
                rounds == round_idx
            ]
            candidates = _move_padding_last(candidates, nodes)
            needs_pruning = candidates[:, degree] != nodes
            candidates[needs_pruning] = self._diverse(
                nodes[needs_pruning], candidates[needs_pruning], duplicate_threshold
            )
            adjacency[nodes] = candidates[:, :degree]

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, duplicate_threshold: float
    ) -> np.ndarray:
        """Select neighbours nearest first, keeping candidates closer to their node than to any already selected."""
        cosines = (
            self.vectors.take(candidates, axis=0) @ self.vectors[nodes, :, None]
        )[:, :, 0]
        entries = np.sort(_pack_entries(cosines, candidates))
        candidates = _unpack_nodes(entries)
        thresholds = np.minimum(_unpack_cosines(entries), duplicate_threshold)
        candidate_vectors = self.vectors.take(candidates, axis=0)
        occludes = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            > thresholds[:, None, :]
        )
        is_selected = candidates != nodes[:, None]
        for rank in range(candidates.shape[1] - 1):
            is_selected[:, rank + 1 :] &= ~(
                occludes[:, rank, rank + 1 :] & is_selected[:, rank, None]
            )
        return _move_padding_last(
            np.where(is_selected, candidates, nodes[:, None]), nodes
        )


def _move_padding_last(candidates: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return np.take_along_axis(
        candidates,
        np.argsort(candidates == nodes[:, None], axis=1, kind="stable"),
        axis=1,
    )


def _pack_entries(cosines: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
    """Pack beam entries that sort by distance, relying on positive floats having the same order as their bits."""
    return (np.float32(2) - cosines).view(np.int32).astype(np.int64) << 32 | (
        nodes << 1 | 1
    )


def _unpack_nodes(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1


def _unpack_cosines(entries: np.ndarray) -> np.ndarray:
    return 2 - (entries >> 32).astype(np.int32).view(np.float32)
