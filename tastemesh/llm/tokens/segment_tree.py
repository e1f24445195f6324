"""Segment trees of character and token counts over the pre-tokenized chunks of a text.

Each tree is stored as a list in heap order: the root is at index 1, the children of ``n`` are at
``2n`` and ``2n + 1``, and the second half holds the leaves. A leaf spans zero or more whole chunks.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tastemesh.llm.common.ragged import RaggedArray, lengths_to_offsets, spans
from tastemesh.llm.tokens.chunks import CHUNK_START, ChunkEncoder

# Initial number of chunks per leaf. Edits can grow a leaf to twice this size before it is split.
CHUNKS_PER_LEAF = 32


def build_sum_trees(chunk_counts: np.ndarray, chunk_offsets: np.ndarray) -> RaggedArray:
    """Build the sum trees for a batch of texts from per-chunk counts."""
    n_chunks = np.diff(chunk_offsets)
    n_leaves = 1 << np.ceil(np.log2(np.maximum(n_chunks / CHUNKS_PER_LEAF, 1))).astype(
        np.int64
    )
    nodes = RaggedArray.of_lengths(spans(0, 2 * n_leaves), 2 * n_leaves)
    depths = np.log2(nodes.values.clip(1)).astype(np.int64)
    chunks_per_node = nodes.spread(n_leaves * CHUNKS_PER_LEAF) >> depths
    starts = (nodes.values - (1 << depths)) * chunks_per_node
    bounds = np.clip([starts, starts + chunks_per_node], 0, nodes.spread(n_chunks))
    start_sums, end_sums = lengths_to_offsets(chunk_counts)[
        bounds + nodes.spread(chunk_offsets[:-1])
    ]
    return RaggedArray(end_sums - start_sums, nodes.offsets)


class Leaf(NamedTuple):
    """A leaf's character and token counts, plus its text if the token count is stale."""

    n_chars: int = 0
    n_tokens: int = 0
    uncounted: str = ""


@dataclass
class CountedText:
    """A text with identically shaped segment trees for its character and token counts.

    Edits update the character sums immediately. Token sums are stale until ``recount_tokens`` runs.
    """

    text: str
    char_sums: list[int]
    token_sums: list[int]
    uncounted: dict[int, str] = field(default_factory=dict)

    @property
    def n_tokens(self) -> int:
        return self.token_sums[1]

    def edit(self, start: int, length: int, replacement: str) -> None:
        """Replace a range, clamped to the text bounds, and mark the affected leaves as dirty."""
        bounds = start, start + max(length, 0)
        start, end = (min(max(bound, 0), len(self.text)) for bound in bounds)
        # Include the adjacent characters, since a chunk boundary depends on both of its neighbors.
        first_leaf, region_start = self._leaf_at(start - 1)
        last_leaf, last_leaf_start = self._leaf_at(min(end, len(self.text) - 1))
        region_end = last_leaf_start + self.char_sums[last_leaf]
        region = self.text[region_start:start] + replacement + self.text[end:region_end]
        self.text = self.text[:start] + replacement + self.text[end:]

        chunks = CHUNK_START.split(region)
        n_leaves = last_leaf - first_leaf + 1
        fits_in_place = len(chunks) <= 2 * CHUNKS_PER_LEAF * n_leaves
        segments = batched(
            chunks, -(-len(chunks) // n_leaves) if fits_in_place else CHUNKS_PER_LEAF
        )
        leaves = [Leaf(len(segment), 0, segment) for segment in map("".join, segments)]
        if fits_in_place:
            self._set_leaves(first_leaf, leaves + [Leaf()] * (n_leaves - len(leaves)))
        else:
            self._reshape(first_leaf, last_leaf, leaves)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing ``position``.

        Negative positions map to the first leaf.
        """
        node, start = 1, 0
        while 2 * node < len(self.char_sums):
            node *= 2
            if position >= start + self.char_sums[node]:
                start += self.char_sums[node]
                node += 1
        return node, start

    def _set_leaves(self, first_leaf: int, leaves: list[Leaf]) -> None:
        for node, leaf in enumerate(leaves, start=first_leaf):
            _set_leaf(self.char_sums, node, leaf.n_chars)
            _set_leaf(self.token_sums, node, leaf.n_tokens)
            self.uncounted.pop(node, None)
            if leaf.uncounted:
                self.uncounted[node] = leaf.uncounted

    def _reshape(self, first_leaf: int, last_leaf: int, leaves: list[Leaf]) -> None:
        """Rebuild the trees with ``leaves`` replacing a range. Other leaves keep their counts."""
        node_counts = enumerate(zip(self.char_sums, self.token_sums))
        nodes = [
            Leaf(*counts, self.uncounted.pop(node, "")) for node, counts in node_counts
        ]
        leaves = nodes[len(nodes) // 2 : first_leaf] + leaves + nodes[last_leaf + 1 :]
        leaves = [leaf for leaf in leaves if leaf.n_chars]
        n_leaves = 1 << (len(leaves) - 1).bit_length()
        self.char_sums, self.token_sums = [0] * (2 * n_leaves), [0] * (2 * n_leaves)
        self._set_leaves(n_leaves, leaves)


def recount_tokens(texts: Sequence[CountedText], encoder: ChunkEncoder) -> list[int]:
    """Re-encode all dirty leaves in one batch and return the re-encoded character count per text."""
    n_chars = [sum(map(len, text.uncounted.values())) for text in texts]
    segments = [segment for text in texts for segment in text.uncounted.values()]
    counts = iter(
        encoder.encode_texts(pa.array(segments, pa.large_string())).lengths.tolist()
    )
    for text in texts:
        for leaf, count in zip(text.uncounted, counts):
            _set_leaf(text.token_sums, leaf, count)
        text.uncounted.clear()
    return n_chars


def _set_leaf(sums: list[int], node: int, value: int) -> None:
    """Set a leaf's value and update the sums of its ancestors."""
    delta = value - sums[node]
    while node:
        sums[node] += delta
        node //= 2
