"""Minimal perfect hashing by hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are pairs of 64-bit hashes. The first selects a bucket of about two keys, and the second is combined with the
bucket's pilot to select a slot, such that n keys map one-to-one onto slots 0 to n - 1.
"""

import numpy as np

from skyledger.llm.words import mix64

PILOT_DTYPE = np.dtype("<i4")


def bucket_count(num_slots: int) -> int:
    return num_slots // 2 + 1


def compute_buckets(keys: np.ndarray, num_slots: int) -> np.ndarray:
    return (mix64(keys[:, 0]) % bucket_count(num_slots)).astype(np.int64)


def compute_slots(keys: np.ndarray, pilots: np.ndarray, num_slots: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. A negative pilot directly encodes a singleton bucket's slot."""
    displaced = mix64(keys[:, 1] ^ mix64(pilots.astype(np.uint64))) % num_slots
    return np.where(pilots < 0, ~pilots, displaced.astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find a pilot for each bucket, largest first. The search is vectorised over buckets of the same size."""
    num_slots = len(keys)
    buckets = compute_buckets(keys, num_slots)
    sort_order = np.lexsort([keys[:, 1], buckets])
    if (
        (np.diff(buckets[sort_order]) == 0) & (np.diff(keys[sort_order, 1]) == 0)
    ).any():
        raise ValueError("the keys of a perfect hash must be distinct")
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(num_slots))
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    is_occupied = np.zeros(num_slots, bool)
    for size in range(bucket_sizes.max(), 1, -1):
        pending = sort_order[bucket_sizes[buckets[sort_order]] == size].reshape(
            -1, size
        )
        while len(pending):
            candidate_slots = compute_slots(
                keys[pending.ravel()], pilots[buckets[pending.ravel()]], num_slots
            )
            is_first_occurrence = np.zeros(len(candidate_slots), bool)
            is_first_occurrence[np.unique(candidate_slots, return_index=True)[1]] = True
            is_collision_free = (
                (is_first_occurrence & ~is_occupied[candidate_slots])
                .reshape(-1, size)
                .all(axis=1)
            )
            is_occupied[candidate_slots.reshape(-1, size)[is_collision_free]] = True
            pending = pending[~is_collision_free]
            pilots[buckets[pending[:, 0]]] += 1
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~is_occupied)
    return pilots
