"""Helpers for expressions over arrays and indices."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    greatest,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

SHUFFLE_ROUNDS = 32
_XXHASH_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; in an array function Spark would evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of ``0 .. size - 1`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012). Each round pairs up the indices and swaps each pair
    based on a hash bit, so it is a bijection for every size and needs neither a lookup table nor a sort.
    """

    def swap_or_not(position: Column, round_num: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_num), size) - position, size)
        return when(
            xxhash64(key, round_num, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def derive_round_keys(key: Column) -> Column:
    """Return the round keys that ``permute`` derives from ``key``."""
    return transform(
        sequence(lit(1), lit(SHUFFLE_ROUNDS)),
        lambda round_num: xxhash64(key, round_num),
    )


def _hash_sign_bits(values: np.ndarray, round_key: int) -> np.ndarray:
    """Return the sign bit (1 if negative) of each long's xxHash64, seeded with ``round_key``."""
    prime1, prime2, prime3, prime4, prime5 = _XXHASH_PRIMES
    mixed = values.view(np.uint64) * prime2
    mixed = (mixed << 31 | mixed >> 33) * prime1 ^ (round_key + prime5 + 8) % 2**64
    mixed = (mixed << 27 | mixed >> 37) * prime1 + prime4
    mixed = (mixed ^ mixed >> 33) * prime2
    return ((mixed ^ mixed >> 29) * prime3 >> 63).view(np.int64)


def unpermute(
    permuted_indices: np.ndarray, size: int, round_keys: Sequence[int]
) -> np.ndarray:
    """Invert ``permute``, given the keys from ``derive_round_keys``. Each round is its own inverse."""
    positions = permuted_indices.astype(np.int64)
    for key in reversed(round_keys):
        partners = key % size - positions
        partners += size * (partners < 0)
        positions += (partners - positions) * _hash_sign_bits(
            np.maximum(positions, partners), key
        )
    return positions
