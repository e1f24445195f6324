"""MinHash signatures (Broder, 1997) and banding for locality-sensitive hashing (LSH)."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exists,
    expr,
    least,
    lit,
    sequence,
    size,
    zip_with,
)

PRIME = 2**31 - 1

# A mask has one bit for each of the first ``MASK_BITS`` signature positions, or is the sentinel
# ``EVERY_POSITION``.
MASK_BITS = 63
EVERY_POSITION = -1


@dataclass(frozen=True)
class HashFamily:
    """Hash functions ``(a * x + b) mod modulus``, one for each ``(a, b)`` in ``coefficients``."""

    coefficients: tuple[tuple[int, int], ...]
    modulus: int = PRIME

    def __post_init__(self) -> None:
        if not self.coefficients:
            raise ValueError("a hash family needs at least one hash")
        if not 1 < self.modulus <= PRIME:
            raise ValueError(
                f"the modulus must be from 2 to {PRIME} for products to fit 64 bits"
            )

    @classmethod
    def seeded(cls, n_hashes: int = 40, seed: int = 42) -> Self:
        """Derive the coefficients from MD5, so that any system can reproduce the signatures."""

        def derive_coefficient(name: str, index: int) -> int:
            digest = hashlib.md5(
                f"{seed}:{name}:{index}".encode(), usedforsecurity=False
            )
            return int(digest.hexdigest()[:8], 16)

        return cls(
            tuple(
                (
                    1 + derive_coefficient("a", k) % (PRIME - 1),
                    derive_coefficient("b", k) % PRIME,
                )
                for k in range(n_hashes)
            )
        )

    def __len__(self) -> int:
        return len(self.coefficients)

    def values_of(self, ids: Sequence[int]) -> list[list[int]]:
        """Hash a small list of ids, returning one list of values per hash function."""
        return [[(a * x + b) % self.modulus for x in ids] for a, b in self.coefficients]

    def signature(self, column: str) -> Column:
        """Aggregate an id column into a MinHash signature. Exact for every 64-bit id."""
        m = self.modulus
        min_exprs = (
            f"min(({a % m}L * pmod(`{column}`, {m}L) + {b % m}L) % {m}L)"
            for a, b in self.coefficients
        )
        return expr(f"array({', '.join(min_exprs)})")


@dataclass(frozen=True)
class Banding:
    """An LSH scheme that splits signatures into ``n_bands`` contiguous bands of equal width."""

    hashes: HashFamily = HashFamily.seeded()
    n_bands: int = 20

    def __post_init__(self) -> None:
        if self.n_bands < 1 or len(self.hashes) % self.n_bands:
            raise ValueError(
                f"{self.n_bands} bands do not divide {len(self.hashes)} hashes"
            )

    @property
    def width(self) -> int:
        """Number of signature values per band."""
        return len(self.hashes) // self.n_bands

    @property
    def band_masks(self) -> list[int]:
        """The bitmask of each band that fits within ``MASK_BITS``."""
        n_masks = min(self.n_bands, MASK_BITS // self.width)
        return [(2**self.width - 1) << band * self.width for band in range(n_masks)]

    def selects(self, mask: str) -> Column:
        """Return whether a bitmask of matching positions covers at least one full band."""
        conditions = (
            f"({mask} & {band_mask}L) = {band_mask}L"
            for band_mask in [EVERY_POSITION, *self.band_masks]
        )
        return expr(f"{mask} != 0 AND ({' OR '.join(conditions)})")

    def band_key(self, signature: Column | str, band: Column) -> Column:
        """Return the signature slice for a zero-based band index."""
        return F.slice(signature, band * self.width + 1, self.width)

    def share_a_band(self, left: Column | str, right: Column | str) -> Column:
        """Return whether two signatures are identical in at least one band."""
        bands = sequence(lit(0), lit(self.n_bands - 1))
        return exists(
            bands, lambda band: self.band_key(left, band) == self.band_key(right, band)
        )

    def selection_probability(self, jaccard: Column) -> Column:
        """Return the probability that sets this similar share a bucket, assuming ideal hashes."""
        return 1 - F.pow(1 - F.pow(jaccard, self.width), self.n_bands)


DEFAULT_BANDING = Banding()
DEFAULT_HASHES = DEFAULT_BANDING.hashes


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of positions at which two signatures match."""
    matches = F.filter(
        zip_with(left, right, lambda x, y: x == y), lambda is_match: is_match
    )
    return size(matches) / size(left)


def merge_signatures(new: Column | str, old: Column | str) -> Column:
    """Return the signature of the union of two sets; ``old`` may be null."""
    return zip_with(new, coalesce(old, new), lambda x, y: least(x, y))
