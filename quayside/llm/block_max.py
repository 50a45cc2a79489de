"""Exact top-k search over sparse vectors with a block-max inverted index.

Based on Ding and Suel, "Faster top-k document retrieval using block-max indexes" (SIGIR 2011), with
blocks aligned on example ID ranges as in Mallia, Suel and Tonellotto (SIGIR 2024).
"""

from __future__ import annotations

import numpy as np

from quayside.llm.batches import offsets_to_parent_indices, concat_ranges

_BLOCK_SIZE = 32
_INITIAL_BLOCK_COUNT = 8


class BlockMaxIndex:
    """Inverted index over sparse vectors in CSR format, with ``borders`` as the row offsets.

    Example ``i`` has ``terms[borders[i]:borders[i + 1]]``, with positive ``weights``. Each posting
    list is split into runs, one per block of examples, and each run stores its maximum weight.
    This gives an upper bound on a block's scores without reading its postings.
    """

    def __init__(
        self, terms: np.ndarray, weights: np.ndarray, borders: np.ndarray, n_terms: int
    ):
        term_order = np.argsort(terms, kind="stable")
        blocks, self._place = np.divmod(
            offsets_to_parent_indices(borders)[term_order], _BLOCK_SIZE
        )
        self._weights = weights[term_order]
        self._n_blocks = len(borders) // _BLOCK_SIZE + 1
        posting_run_keys = terms[term_order].astype(np.int64) * self._n_blocks + blocks
        run_keys, self._run_start, self._run_length = np.unique(
            posting_run_keys, return_index=True, return_counts=True
        )
        run_terms, self._run_block = np.divmod(run_keys, self._n_blocks)
        self._run_max = np.maximum.reduceat(self._weights, self._run_start)
        self._first_run = np.searchsorted(run_terms, np.arange(n_terms + 1))
        self.blocks_scored = 0

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the IDs and scores of the top ``k`` examples by positive inner product.

        Ties are broken by lowest ID. Blocks are scored in batches, by descending upper bound,
        until no remaining block can change the top ``k``.
        """
        n_runs = self._first_run[terms + 1] - self._first_run[terms]
        runs = concat_ranges(self._first_run[terms], n_runs)
        run_weights = np.repeat(weights, n_runs)
        upper_bounds = np.bincount(
            self._run_block[runs], run_weights * self._run_max[runs]
        )
        pending_blocks = np.flatnonzero(upper_bounds)
        pending_blocks = pending_blocks[
            np.argsort(-upper_bounds[pending_blocks], kind="stable")
        ]
        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = _INITIAL_BLOCK_COUNT
        while len(pending_blocks):
            batch_ids, batch_scores = self._score(
                pending_blocks[:batch_size], runs, run_weights
            )
            top_ids = np.concatenate([top_ids, batch_ids])
            scores = np.concatenate([scores, batch_scores])
            top_ids, scores = _top_k(top_ids, scores, k)
            pending_blocks = pending_blocks[batch_size:]
            batch_size = batch_size * 4
            if len(top_ids) == k:
                may_win_tie = (upper_bounds[pending_blocks] == scores[-1]) & (
                    pending_blocks * _BLOCK_SIZE < top_ids[-1]
                )
                pending_blocks = pending_blocks[
                    (upper_bounds[pending_blocks] > scores[-1]) | may_win_tie
                ]
        return top_ids, scores

    def _score(
        self, blocks: np.ndarray, runs: np.ndarray, run_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        self.blocks_scored += len(blocks)
        block_to_slot = np.full(self._n_blocks, -1)
        block_to_slot[blocks] = np.arange(len(blocks))
        slots = block_to_slot[self._run_block[runs]]
        selected = np.flatnonzero(slots >= 0)
        lengths = self._run_length[runs[selected]]
        postings = concat_ranges(self._run_start[runs[selected]], lengths)
        run_indices = np.repeat(selected, lengths)
        scores = np.bincount(
            slots[run_indices] * _BLOCK_SIZE + self._place[postings],
            run_weights[run_indices] * self._weights[postings],
        )
        hits = np.flatnonzero(scores)
        return (
            blocks[hits // _BLOCK_SIZE] * _BLOCK_SIZE + hits % _BLOCK_SIZE,
            scores[hits],
        )


def _top_k(
    example_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        example_ids = example_ids[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((example_ids, -scores))[:k]
    return example_ids[order], scores[order]
