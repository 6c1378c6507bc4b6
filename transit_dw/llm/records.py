"""Fixed-width records packed into binary rows, for shuffles of very many small values.

A task packs what goes to one part into one row, so the shuffle moves few rows, and the receiving
task gets its values as arrays. ``repartitionById`` on ``part`` brings a part's rows together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOB = "part int, kind string, data binary"


def to_bytes(records: np.ndarray) -> bytes:
    """Records column by column, which compresses better than row by row."""
    return b"".join(np.ascontiguousarray(records[name]).tobytes() for name in records.dtype.names)


def from_bytes(data: list[bytes], kind: np.dtype) -> np.ndarray:
    """All records of several :func:`to_bytes` results."""
    parts = []
    for part in data:
        records, at = np.empty(len(part) // kind.itemsize, kind), 0
        for name in kind.names:
            records[name] = np.frombuffer(part, kind[name], len(records), at)
            at += len(records) * kind[name].itemsize
        parts.append(records)
    return np.concatenate(parts) if parts else np.empty(0, kind)


def dealt(records: np.ndarray, key: np.ndarray, parts: int, name: str) -> Iterator[tuple[int, str, bytes]]:
    """Records by the part that their key belongs to, as ``(part, name, bytes)``."""
    part = (key % key.dtype.type(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    for k in np.flatnonzero(np.diff(cuts)).tolist():
        yield k, name, to_bytes(records[order[cuts[k] : cuts[k + 1]]])


def blob_rows(found: list[tuple[int, str, bytes]]) -> pa.RecordBatch:
    """``(part, kind, data)`` tuples as rows of the schema ``BLOB``."""
    part, kind, data = zip(*found) if found else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(kind, pa.string()), pa.array(data, pa.binary())],
                                      ["part", "kind", "data"])


def by_kind(kinds: pa.Array, data: pa.Array) -> dict[str, list[bytes]]:
    """Blobs by what they hold."""
    found = defaultdict(list)
    for kind, part in zip(kinds.to_pylist(), data.to_pylist()):
        found[kind].append(part)
    return found


def all_by_kind(batches: Iterator[pa.RecordBatch]) -> dict[str, list[bytes]]:
    """All blobs of a task by what they hold."""
    found = defaultdict(list)
    for batch in batches:
        for kind, parts in by_kind(batch.column("kind"), batch.column("data")).items():
            found[kind] += parts
    return found
