"""A cache from short byte strings to token ids, with vectorized batch reads and writes."""

from collections.abc import Callable

import numpy as np

from tastemesh.llm.common.ragged import RaggedArray, spans
from tastemesh.llm.common.words import mix64

# Keys store the full chunk and its length, so hash collisions cannot cause false hits.
KEY_BYTES = 24

# Bitmasks that select the chunk's bytes within a key, indexed by chunk length.
KEY_MASKS = (255 * np.tri(KEY_BYTES, k=-1, dtype=np.uint8)).view(np.uint64)


class ChunkCache:
    """A direct-mapped cache where the last write to a slot wins. Uses at most 96 MiB by default.

    Token ids are stored in a pool with the narrowest dtype that fits them. The cache is cleared
    when the pool is full.
    """

    def __init__(self, slot_bits: int = 21, pool_size: int = 1 << 23) -> None:
        self._slot_bits = slot_bits
        self._slots = np.zeros((1 << slot_bits, KEY_BYTES // 8 + 1), np.uint64)
        self._pool = np.zeros(pool_size, np.uint16)
        self._n_pooled = 0

    def get(
        self, chunks: RaggedArray, encode: Callable[[RaggedArray], RaggedArray]
    ) -> RaggedArray:
        """Return token ids for distinct, non-empty chunks, calling ``encode`` for cache misses."""
        keys = _build_cache_keys(chunks)
        slots = mix64(mix64(mix64(keys[:, 0]) + keys[:, 1]) + keys[:, 2]) >> (
            64 - self._slot_bits
        )
        entries = self._slots.take(slots.view(np.int64), axis=0)
        is_hit = (entries[:, :-1] == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        starts, lengths = np.divmod(entries[:, -1].view(np.int64), 1 << 32)
        new_ids = encode(chunks.take(misses))
        lengths[misses] = new_ids.lengths

        ids = RaggedArray.of_lengths(np.empty(lengths.sum(), np.uint32), lengths)
        cached_ids = self._pool[spans(starts[hits], lengths[hits])]
        ids.values[ids.spread(is_hit)], ids.values[ids.spread(~is_hit)] = (
            cached_ids,
            new_ids.values,
        )
        cacheable = np.flatnonzero(chunks.lengths[misses] < KEY_BYTES)
        self._add(
            slots[misses[cacheable]], keys[misses[cacheable]], new_ids.take(cacheable)
        )
        return ids

    def _add(self, slots: np.ndarray, keys: np.ndarray, ids: RaggedArray) -> None:
        start, self._n_pooled = self._n_pooled, self._n_pooled + len(ids.values)
        if self._n_pooled > len(self._pool):
            self._slots[:], self._n_pooled = 0, 0
            return
        if ids.values.max(initial=0) > np.iinfo(self._pool.dtype).max:
            self._pool = self._pool.astype(np.uint32)
        self._pool[start : self._n_pooled] = ids.values
        packed_spans = (start + ids.offsets[:-1]) << 32 | ids.lengths
        self._slots[slots] = np.column_stack([keys, packed_spans.view(np.uint64)])


def _build_cache_keys(chunks: RaggedArray) -> np.ndarray:
    """Build fixed-width keys from each chunk's bytes, zero padding and a trailing length byte.

    Oversized chunks get a truncated key that never matches a stored key.
    """
    padded = np.concatenate([chunks.values, np.zeros(KEY_BYTES, np.uint8)])
    windows = np.ndarray(len(chunks.values) + 1, f"V{KEY_BYTES}", padded, strides=(1,))
    keys = windows[chunks.offsets[:-1]].view(np.uint64).reshape(-1, KEY_BYTES // 8)
    keys &= KEY_MASKS.take(chunks.lengths, axis=0, mode="clip")
    keys.view(np.uint8)[:, -1] = np.minimum(chunks.lengths, KEY_BYTES)
    return keys
