"""Exact top-k search over sparse non-negative vectors with a block-max inverted index.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011. The maximum weight
of each term in each block of rows gives an upper bound on the scores in that block, so a search can
prune blocks that cannot reach the current k-th best score.
"""

from dataclasses import dataclass

import numpy as np

from stayscope.llm.batches import (
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

BLOCK_ROWS = 32

_INITIAL_BATCH_BLOCKS = 8
_DECIMALS = 9

Vector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BlockMaxIndex:
    """Inverted index with postings sorted by term and row, grouped into non-empty (term, block) cells.

    Term t has cells ``first_cells[t]:first_cells[t + 1]``. Cell c belongs to block ``blocks[c]``, and its
    postings start at ``starts[c]``. Index size thus scales with the number of postings, not terms times blocks.
    """

    rows: np.ndarray
    weights: np.ndarray
    first_cells: np.ndarray
    blocks: np.ndarray
    starts: np.ndarray
    block_maxima: np.ndarray

    @classmethod
    def build(cls, vectors: list[Vector], term_count: int) -> "BlockMaxIndex":
        """Build an index from (terms, weights) vectors. Pruning works best when adjacent vectors are similar."""
        block_count = len(vectors) // BLOCK_ROWS + 1
        terms = np.concatenate(
            [np.zeros(0, np.int64), *(terms for terms, _ in vectors)]
        )
        weights = np.concatenate([np.zeros(0), *(weights for _, weights in vectors)])
        rows = offsets_to_parent_indices(
            counts_to_offsets([len(terms) for terms, _ in vectors])
        )
        cells = terms * block_count + rows // BLOCK_ROWS
        order = np.argsort(cells, kind="stable")
        cells, counts = np.unique(cells, return_counts=True)
        rows, weights, starts = (
            rows[order].astype(np.int32),
            weights[order],
            counts_to_offsets(counts),
        )
        first_cells = np.searchsorted(cells, np.arange(term_count + 1) * block_count)
        return cls(
            rows,
            weights,
            first_cells,
            cells % block_count,
            starts,
            np.maximum.reduceat(weights, starts[:-1]),
        )

    def nearest(self, query: Vector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows and scores of the top ``k`` positive dot products, best first. Ties favour the lower row."""
        terms, weights = query
        cell_counts = self.first_cells[terms + 1] - self.first_cells[terms]
        cells = concat_ranges(self.first_cells[terms], cell_counts)
        weights = np.repeat(weights, cell_counts)
        blocks = self.blocks[cells]
        upper_bounds = np.bincount(blocks, weights * self.block_maxima[cells])
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        top_rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        batch_size = _INITIAL_BATCH_BLOCKS
        while len(pending):
            in_batch = (
                np.bincount(pending[:batch_size], minlength=len(upper_bounds))[blocks]
                > 0
            )
            starts = self.starts[cells[in_batch]]
            counts = self.starts[cells[in_batch] + 1] - starts
            postings = concat_ranges(starts, counts)
            row_scores = np.bincount(
                self.rows[postings],
                self.weights[postings] * np.repeat(weights[in_batch], counts),
            )
            candidates = np.flatnonzero(
                row_scores
                > (scores[-1] - 10.0 ** -_DECIMALS if len(top_rows) == k else 0)
            )
            top_rows = np.append(top_rows, candidates)
            scores = np.append(scores, row_scores[candidates].round(_DECIMALS))
            top_k = np.lexsort((top_rows, -scores))[:k]
            top_rows = top_rows[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = batch_size * 4
            if len(top_rows) == k:
                pending = pending[upper_bounds[pending] > scores[-1] - 10.0**-_DECIMALS]
        return top_rows, scores
