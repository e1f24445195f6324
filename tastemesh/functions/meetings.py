"""The array arithmetic that ``plans.packed_tiles`` runs inside its tasks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tastemesh.functions.columns import Columns

# A step ends with the id at which it has reached this many meetings.
MEETINGS_PER_STEP = 1 << 16


class Cooccurrences(NamedTuple):
    """All meetings of some pairs of ids. Entries are given by their position in the tile.

    Attributes:
        pair: For each meeting, the number of its pair.
        a: For each meeting, the entry of the lower id.
        b: For each meeting, the entry of the higher id.
        pair_a: For each pair, one entry of the lower id.
        pair_b: For each pair, one entry of the higher id.
    """

    pair: np.ndarray
    a: np.ndarray
    b: np.ndarray
    pair_a: np.ndarray
    pair_b: np.ndarray


def compress_array(numbers: np.ndarray) -> bytes:
    """Compress numbers. Bytes of equal significance are alike, so they are put side by side."""
    planes = numbers.view(np.uint8).reshape(len(numbers), -1).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def decompress_array(squeezed: bytes, count: int, kind: type[np.generic]) -> np.ndarray:
    """The numbers that were given to ``squeeze``."""
    planes = pa.decompress(squeezed, count * np.dtype(kind).itemsize, "zstd")
    return (
        np.column_stack(np.frombuffer(planes, np.uint8).reshape(-1, count))
        .ravel()
        .view(kind)
    )


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Numbers from 0, without gaps, that are equal where the values are."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return values.dictionary_encode().indices.to_numpy()


def find_cooccurrences(
    entries: Columns, left: np.ndarray, right: np.ndarray | None
) -> Iterator[Cooccurrences]:
    """Pair the left entries with the right ones, or else with each other, a few ids at a time.

    Two entries meet if they have the same ``token``, another ``id``, and no common bit in ``kind``.
    """
    ids, kinds = entries["id"], entries["kind"]
    tokens = factorize(entries["token"])
    owners = factorize(ids)
    partners = left if right is None else right
    lists = {}
    for kind in np.flatnonzero(np.bincount(kinds[partners])).tolist():
        members = partners[kinds[partners] == kind]
        bounds = np.bincount(tokens[members] + 1, minlength=tokens.max() + 2).cumsum(
            dtype=np.int32
        )
        lists[kind] = members[np.argsort(tokens[members], kind="stable")], bounds

    def n_partners(own: np.ndarray, kind: int) -> np.ndarray:
        (_, bounds), token = lists[kind], tokens[own]
        return np.where(kinds[own] & kind, 0, bounds[token + 1] - bounds[token])

    def with_partners(own: np.ndarray, kind: int) -> tuple[np.ndarray, np.ndarray]:
        (members, bounds), counts = lists[kind], n_partners(own, kind)
        shifts = bounds[tokens[own] + 1] - counts.cumsum()
        return (
            own.repeat(counts),
            members[np.arange(counts.sum()) + shifts.repeat(counts)],
        )

    load = sum(
        (n_partners(left, kind) for kind in lists), np.zeros(len(left), np.int64)
    )
    for own in _steps(left[load > 0], owners, load[load > 0]):
        one, other = map(
            np.concatenate, zip(*(with_partners(own, kind) for kind in lists))
        )
        is_lower = ids[one] < ids[other]
        if right is None:
            a, b = one, other = one[is_lower], other[is_lower]
        else:
            a = np.where(is_lower, one, other)
            b = np.where(is_lower, other, one)
        keys, pair = np.unique_inverse(
            owners[one].astype(np.int64) << 32 | owners[other]
        )
        example = np.empty(len(keys), np.intp)
        example[pair] = np.arange(len(pair))
        yield Cooccurrences(pair, a, b, a[example], b[example])


def _steps(
    entries: np.ndarray, owners: np.ndarray, load: np.ndarray
) -> list[np.ndarray]:
    """Divide entries by their load, keeping those of one owner together."""
    if not len(entries):
        return []
    by_owner = np.bincount(owners[entries], load).astype(np.int64)
    steps = ((by_owner.cumsum() - by_owner) // MEETINGS_PER_STEP)[owners[entries]]
    ordered = np.sort(steps << 32 | entries)
    return np.split(ordered & 0xFFFFFFFF, np.flatnonzero(np.diff(ordered >> 32)) + 1)
