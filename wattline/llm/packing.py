"""Hashes packed many to a row, and finding those that occur in two places.

A row per hash costs several times the hash itself in a shuffle.  Here each
slice sends one row per bucket of hashes, with all its hashes as bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Columns of packed rows; keys below zero address a block, others a bucket.
PACKED = "key bigint, hashes binary, blocks binary"


def pack(keys: np.ndarray, *columns: np.ndarray) -> list:
    """Distinct keys, and per column the values of each key as bytes."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    cuts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else keys
    bounds = [*cuts.tolist(), len(keys)]
    return [keys[cuts], *([column[order][a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                          for column in columns)]


def unpack(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def pack_occurrences(hashes: np.ndarray, block: np.ndarray, buckets: int) -> dict:
    """Packed rows of the hashes of a slice, with the block of each.

    Hashes seen twice in the slice are confirmed and go straight to their
    blocks; one entry still tells the others' bucket.  So a very common hash
    arrives in its bucket once per slice."""
    _, first, which, seen = np.unique(hashes, return_index=True, return_inverse=True,
                                      return_counts=True)
    twice = seen[which] > 1
    told = np.where(seen > 1, -1, block[first]).astype(np.int32)
    sent = pack((hashes[first] % np.uint64(buckets)).astype(np.int64), hashes[first], told)
    direct = pack(-1 - block[twice].astype(np.int64), hashes[twice], block[twice].astype(np.int32))
    return {name: [*a, *b] for name, a, b in zip(("key", "hashes", "blocks"), sent, direct)}


def confirm(rows: pa.Table) -> pa.Table:
    """Hashes of one bucket that occur in two places, packed by block: columns
    ``block int, hashes binary``."""
    hashes, blocks = unpack(rows["hashes"], np.uint64), unpack(rows["blocks"], np.int32)
    if rows["key"][0].as_py() >= 0:
        order = np.argsort(hashes, kind="stable")
        hashes, blocks = hashes[order], blocks[order]
        same = hashes[1:] == hashes[:-1]
        group = np.concatenate([[0], np.cumsum(~same)])
        known = (np.bincount(group) > 1) | (np.bincount(group, blocks < 0) > 0)
        keep = known[group] & (blocks >= 0)
        hashes, blocks = hashes[keep], blocks[keep]
    return pa.table(dict(zip(("block", "hashes"), pack(blocks, hashes))),
                    schema=pa.schema([("block", pa.int32()), ("hashes", pa.binary())]))
