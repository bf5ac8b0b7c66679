"""Repeatable pseudo-random numbers for the keys in a NumPy array."""

import sys

import numpy as np
from pyspark import cloudpickle

_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def xxhash64(*values: np.ndarray | int) -> np.ndarray:
    """What the column function of this name gives for arrays of bigints and for ints."""

    def rotated(bits: np.ndarray, by: int) -> np.ndarray:
        return (bits << by) | (bits >> (64 - by))

    p1, p2, p3, p4, p5 = _PRIMES
    state = np.array([42], np.uint64)
    for value in values:
        if isinstance(value, int):
            state = (
                rotated(
                    (state + p5 + 4) ^ (np.array([value & 0xFFFFFFFF], np.uint64) * p1),
                    23,
                )
                * p2
                + p3
            )
        else:
            state = (
                rotated(
                    (state + p5 + 8) ^ (rotated(value.astype(np.uint64) * p2, 31) * p1),
                    27,
                )
                * p1
                + p4
            )
        state = (state ^ (state >> 33)) * p2
        state = (state ^ (state >> 29)) * p3
        state ^= state >> 32
    return state.astype(np.int64)


# This function travels with its tasks, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
