"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index (Ding and Suel, 2011).

The indexed vectors are partitioned into blocks, and each term stores its maximum posting weight per block. These maxima
give an upper bound on a query's dot product with any vector in the block. Blocks are scanned in descending order of
upper bound, and a block is pruned if its bound is below the query's current k-th best score.
"""

from typing import NamedTuple

import numpy as np

from tillhouse.llm.kernels.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)

BLOCK_SIZE = 32

# Queries are processed in batches that may read roughly this many postings.
_GROUP_POSTINGS = 2**20


class Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, selector: np.ndarray | slice) -> "Sparse":
        """Select entries by index array, boolean mask or slice."""
        return Sparse(*(field[selector] for field in self))

    @classmethod
    def join(cls, *parts: "Sparse") -> "Sparse":
        """Concatenate the entries of zero or more matrices."""
        empty = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return cls(*map(np.concatenate, zip(empty, *parts)))

    def ranked(self) -> tuple["Sparse", np.ndarray]:
        """Return the entries sorted by row, descending value and column, and each entry's rank within its row."""
        entries = self.take(np.lexsort((self.columns, -self.values, self.rows)))
        return entries, np.arange(len(self.rows)) - np.repeat(*find_runs(entries.rows))


class BlockMaxIndex:
    """An inverted index over matrix rows with positive values. Pruning works best when similar rows are adjacent."""

    def __init__(
        self,
        vectors: Sparse,
        n_vectors: int,
        n_terms: int,
        block_size: int = BLOCK_SIZE,
    ):
        self._block_size = block_size
        self._n_blocks = n_vectors // block_size + 1
        self._postings = postings = vectors.take(
            np.argsort(vectors.columns, kind="stable")
        )
        self._term_postings = np.bincount(postings.columns, minlength=n_terms)
        # A run holds the postings for one (term, block) pair.
        self._run_starts, self._run_lengths = find_runs(
            postings.columns * self._n_blocks + postings.rows // block_size
        )
        self._run_blocks = postings.rows[self._run_starts] // block_size
        self._run_maxima = np.maximum.reduceat(postings.values, self._run_starts)
        self._term_runs = postings.columns[self._run_starts].searchsorted(
            np.arange(n_terms + 1)
        )

    def nearest(self, queries: Sparse, k: int) -> Sparse:
        """Return each query's top ``k`` positive dot products as (query, vector, score), breaking ties by vector."""
        query_starts, lengths = find_runs(queries.rows)
        batch_ids = (
            lengths_to_offsets(self._term_postings[queries.columns])[query_starts]
            // _GROUP_POSTINGS
        )
        starts, sizes = find_runs(np.repeat(batch_ids, lengths))
        return Sparse.join(
            *(
                self._search(queries.take(slice(start, start + size)), k)
                for start, size in zip(starts, sizes)
            )
        )

    def _search(self, queries: Sparse, k: int) -> Sparse:
        query_starts, lengths = find_runs(queries.rows)
        n_runs = np.diff(self._term_runs)[queries.columns]
        runs = concat_ranges(self._term_runs[queries.columns], n_runs)
        weights = np.repeat(queries.values, n_runs)
        # Group the runs by (query, block) pair.
        pair_keys = (
            np.repeat(parent_indices(lengths), n_runs) * self._n_blocks
            + self._run_blocks[runs]
        )
        pair_keys, run_to_pair = np.unique(pair_keys, return_inverse=True)
        query_indices, blocks = np.divmod(pair_keys, self._n_blocks)
        upper_bounds = np.bincount(run_to_pair, weights * self._run_maxima[runs])
        pairs, pair_ranks = Sparse(
            query_indices, np.arange(len(upper_bounds)), upper_bounds
        ).ranked()

        top_k = Sparse.join()
        thresholds = np.zeros(len(query_starts))
        next_rank = 0
        while next_rank <= pair_ranks.max(initial=-1):
            should_scan = (
                (pair_ranks >= next_rank)
                & (pair_ranks < 4 * next_rank + 2)
                & (pairs.values >= thresholds[pairs.rows])
            )
            to_scan = pairs.columns[should_scan]
            next_rank = 4 * next_rank + 2
            slots = np.full(len(upper_bounds), -1)
            slots[to_scan] = np.arange(len(to_scan))
            selected = np.flatnonzero(slots[run_to_pair] >= 0)
            slot, offset, products = self._products(
                runs[selected], weights[selected], slots[run_to_pair[selected]]
            )
            candidates = Sparse(
                query_indices[to_scan][slot],
                blocks[to_scan][slot] * self._block_size + offset,
                products,
            )
            top_k, ranks = Sparse.join(
                top_k, candidates.take(candidates.values >= thresholds[candidates.rows])
            ).ranked()
            thresholds[top_k.rows[ranks == k - 1]] = top_k.values[ranks == k - 1]
            top_k = top_k.take(ranks < k)
        return top_k._replace(rows=queries.rows[query_starts][top_k.rows])

    def _products(
        self, runs: np.ndarray, weights: np.ndarray, slots: np.ndarray
    ) -> Sparse:
        """Accumulate weighted postings per slot and return (slot, offset within block, dot product) entries."""
        lengths = self._run_lengths[runs]
        postings = self._postings.take(concat_ranges(self._run_starts[runs], lengths))
        flat_indices = (
            np.repeat(slots, lengths) * self._block_size
            + postings.rows % self._block_size
        )
        products = np.bincount(
            flat_indices, np.repeat(weights, lengths) * postings.values
        )
        nonzero = np.flatnonzero(products)
        return Sparse(*np.divmod(nonzero, self._block_size), products[nonzero])
