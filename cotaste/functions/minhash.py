"""A seeded family of MinHash functions that is reproducible across engines.

Let ``H(s)`` be the first 15 hex digits of the MD5 of the string ``s``. Hash ``k`` of an element is
``(a * H(element) + b) mod PRIME``, where ``a`` and ``b`` are derived from ``H("<seed>:a:<k>")``
and ``H("<seed>:b:<k>")``.
"""

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, conv, md5, substring

PRIME = 2**31 - 1
DEFAULT_SEED = 42

_HEX_DIGITS = 15


@dataclass(frozen=True)
class Banding:
    """LSH banding: splits a signature into ``bands`` bands of ``rows`` consecutive values."""

    bands: int = 5
    rows: int = 2

    def __post_init__(self):
        if self.bands < 1 or self.rows < 1:
            raise ValueError("A banding needs at least one band of at least one row")

    @property
    def n_hashes(self) -> int:
        """The signature length covered by the bands."""
        return self.bands * self.rows

    def keys(self, signature: Column) -> Column:
        """Return the signature's band keys as an array of arrays."""
        return array(*(self._key(signature, band) for band in range(self.bands)))

    def agree(self, left: Column, right: Column) -> Column:
        """Check whether two signatures have at least one identical band."""
        matches = [
            self._key(left, band) == self._key(right, band)
            for band in range(self.bands)
        ]
        return array_contains(array(*matches), True)

    def find_probability(self, jaccard: Column) -> Column:
        """Return the probability that two sets with this similarity match in at least one band."""
        return 1 - (1 - jaccard**self.rows) ** self.bands

    def _key(self, signature: Column, band: int) -> Column:
        return F.slice(signature, band * self.rows + 1, self.rows)


DEFAULT_BANDING = Banding()


def _digest(text: str) -> int:
    return int(
        hashlib.md5(text.encode(), usedforsecurity=False).hexdigest()[:_HEX_DIGITS], 16
    )


def element_hash(element: Column) -> Column:
    """Compute ``H(element) mod PRIME``, the expensive base hash shared by all hash functions.

    Applying the modulus first keeps all later products within 64 bits.
    """
    digits = substring(md5(element.cast("string")), 1, _HEX_DIGITS)
    return conv(digits, 16, 10).cast("bigint") % PRIME


def hash_values(
    base_hash: Column, n_hashes: int, seed: int = DEFAULT_SEED
) -> list[Column]:
    """Derive an element's first ``n_hashes`` hash values from its ``element_hash``."""
    multipliers = [1 + _digest(f"{seed}:a:{k}") % (PRIME - 1) for k in range(n_hashes)]
    offsets = [_digest(f"{seed}:b:{k}") % PRIME for k in range(n_hashes)]
    return [(base_hash * a + b) % PRIME for a, b in zip(multipliers, offsets)]


def signature_agg(base_hash: Column, n_hashes: int, seed: int = DEFAULT_SEED) -> Column:
    """Aggregate a group's elements into a MinHash signature: the minimum of each hash function."""
    return array(*map(F.min, hash_values(base_hash, n_hashes, seed)))
