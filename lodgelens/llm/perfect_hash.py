"""Minimal perfect hashing by hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

The n keys are hashed into about n / 2 buckets. Each bucket stores one displacement, chosen so that
all keys map to distinct slots from 0 to n - 1. A slot lookup therefore reads exactly one value.
"""

from collections.abc import Iterable

import numpy as np
from xxhash import xxh3_128_digest

KEY_HASH_DTYPE = np.dtype([("spread", "<u8"), ("fingerprint", "<u8")])
DISPLACEMENT_DTYPE = np.dtype("<i4")

# The increment and the multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def hash_keys(keys: Iterable[str]) -> np.ndarray:
    """Return two independent 64-bit hashes per key: a bucket hash (`spread`) and a `fingerprint`."""
    return np.frombuffer(
        b"".join(xxh3_128_digest(key.encode()) for key in keys), KEY_HASH_DTYPE
    )


def bucket_count(n_keys: int) -> int:
    """Return the number of buckets, and so of displacements, for `n_keys` keys."""
    return n_keys // 2 + 1


def compute_buckets(hashes: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's bucket index into the displacement table."""
    return (hashes["spread"] % np.uint64(bucket_count(n_keys))).astype(np.int64)


def compute_slots(
    hashes: np.ndarray, displacements: np.ndarray, n_keys: int
) -> np.ndarray:
    """Return each key's slot, given its bucket's displacement.

    A negative displacement encodes the slot directly, as its bitwise complement.
    """
    mixed = hashes["fingerprint"] + displacements.astype(np.uint64) * _INCREMENT
    for multiplier in _MULTIPLIERS:
        mixed = (mixed ^ (mixed >> np.uint64(30))) * multiplier
    hashed_slots = ((mixed >> np.uint64(16)) % np.uint64(n_keys)).astype(np.int64)
    return np.where(displacements < 0, ~displacements, hashed_slots)


def find_displacements(hashes: np.ndarray) -> np.ndarray:
    """Find displacements that map the keys one-to-one onto the slots.

    Large buckets are placed first, while most slots are free. All buckets of the same size try a
    displacement at once, and keep it if their slots are free and don't collide with earlier keys
    in that round.
    """
    n_keys = len(hashes)
    buckets = compute_buckets(hashes, n_keys)
    order = np.lexsort((hashes["fingerprint"], buckets))
    hashes, buckets = hashes[order], buckets[order]
    if np.any((np.diff(buckets) == 0) & (np.diff(hashes["fingerprint"]) == 0)):
        raise ValueError("The keys of a perfect hash function must be distinct.")

    sizes = np.bincount(buckets)[buckets]
    displacements = np.zeros(bucket_count(n_keys), DISPLACEMENT_DTYPE)
    occupied = np.zeros(n_keys, bool)
    for size in np.unique(sizes[sizes > 1])[::-1]:
        pending = np.flatnonzero(sizes == size).reshape(-1, size)
        while len(pending):
            slots = compute_slots(
                hashes[pending], displacements[buckets[pending]], n_keys
            )
            fits = ~occupied[slots].any(axis=1)
            candidate_slots = slots[fits]
            is_first_occurrence = np.zeros(candidate_slots.size, bool)
            is_first_occurrence[np.unique(candidate_slots, return_index=True)[1]] = True
            fits[fits] = is_first_occurrence.reshape(-1, size).all(axis=1)
            occupied[slots[fits]] = True
            pending = pending[~fits]
            displacements[buckets[pending[:, 0]]] += 1
    displacements[buckets[sizes == 1]] = ~np.flatnonzero(~occupied)
    return displacements
