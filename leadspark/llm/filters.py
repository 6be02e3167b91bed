"""Bloom filters of fixed size, built by Spark tasks.

A key is a 64-bit hash. Its upper bits choose one of ``PARTS`` parts and its
lower bits two places in the part, so that every part can be filled by a task
of its own. The size is fixed, which bounds what is sent to the driver and
back; with more keys the filters let more through and never miss one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PARTS = 64
#: Places in a part, as a power of two; all parts take 32 MB.
PART_BITS = 22
KEYS_SCHEMA = "part int, keys binary"


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64((1 << PART_BITS) - 1)
    return keys & mask, (keys >> np.uint64(PART_BITS)) & mask


def _part(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(58)).astype(np.int64)


def _test(bits: np.ndarray, place: np.ndarray) -> np.ndarray:
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _set(bits: np.ndarray, place: np.ndarray) -> None:
    np.bitwise_or.at(bits, place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))


def packed(keys: np.ndarray) -> pa.RecordBatch:
    """The keys as one row for each part, in the form of ``KEYS_SCHEMA``."""
    keys = keys[np.argsort(_part(keys), kind="stable")]
    ends = np.cumsum(np.bincount(_part(keys), minlength=PARTS))
    rows = [(i, keys[a:b].tobytes()) for i, (a, b) in enumerate(zip([0, *ends[:-1]], ends)) if b > a]
    return pa.RecordBatch.from_arrays(
        [pa.array([i for i, _ in rows], pa.int32()), pa.array([x for _, x in rows], pa.binary())], ["part", "keys"])


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    once: dict[int, np.ndarray] = {}
    twice: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, blob in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if part not in once:
                once[part], twice[part] = (np.zeros(1 << (PART_BITS - 3), np.uint8) for _ in range(2))
            keys = np.sort(np.frombuffer(blob, np.uint64))
            first, second = _places(keys)
            again = _test(once[part], first) & _test(once[part], second)
            again[1:] |= keys[1:] == keys[:-1]
            for place in (first, second):
                _set(once[part], place)
                _set(twice[part], place[again])
    for part in once:
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), *(pa.array([zlib.compress(x[part].tobytes(), 1)], pa.binary())
                                             for x in (once, twice))], ["part", "once", "twice"])


class Filter:
    """Whether keys may have been seen; false answers are certain."""

    def __init__(self, parts: dict[int, bytes]):
        self.parts, self.bits = parts, None

    def __getstate__(self) -> dict:
        return {"parts": self.parts, "bits": None}

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        if self.bits is None:
            empty = bytes(1 << (PART_BITS - 3))
            self.bits = np.frombuffer(b"".join(
                zlib.decompress(self.parts[i]) if i in self.parts else empty for i in range(PARTS)), np.uint8)
        start = _part(keys).astype(np.uint64) << np.uint64(PART_BITS)
        first, second = _places(keys)
        return _test(self.bits, start | first) & _test(self.bits, start | second)


def once_and_twice(keys: DataFrame) -> tuple[Filter, Filter]:
    """Filters of the keys seen at all and of those seen more than once, from
    rows of ``KEYS_SCHEMA``."""
    rows = keys.repartition(PARTS, "part").mapInArrow(_fold, "part int, once binary, twice binary").collect()
    return Filter({r.part: bytes(r.once) for r in rows}), Filter({r.part: bytes(r.twice) for r in rows})
