"""Which hashes of a corpus occur more than once, counted in bounded groups.

Tasks send runs of 64-bit hashes packed in binary columns, one row for each group and block of texts, so
a corpus of billions of hashes moves as few large rows. All hashes that can be equal share a group.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKED = "group int, hashes binary, sizes binary, keys binary, starts binary, weights binary"
GROUP_BYTES = 12 << 20
#: A table of up to this many bytes is sent to every executor for a join; a larger one is shuffled.
BROADCAST_BYTES = 32 << 20


class Runs(NamedTuple):
    """Runs of hashes: where each comes from (``keys``, ``starts``) and how many copies it stands for."""

    hashes: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    weights: np.ndarray


def group_count(documents: DataFrame, text: str = "text", group_bytes: int = GROUP_BYTES) -> int:
    """Groups that hold about ``group_bytes`` of text each."""
    total = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return int(total // group_bytes) + 1


def small_side(rows: DataFrame, size: int) -> DataFrame:
    """The rows, marked for a broadcast join if their measured ``size`` in bytes allows it."""
    return F.broadcast(rows) if size <= BROADCAST_BYTES else rows


def pack(runs: Runs, groups: np.ndarray) -> pa.RecordBatch:
    """One row for each group, in the columns of ``PACKED``; ``groups`` has the group of each run."""
    order = np.argsort(groups, kind="stable")
    cuts = np.searchsorted(groups[order], np.unique(groups))
    firsts = np.cumsum(runs.sizes) - runs.sizes
    columns: dict[str, list] = {name: [] for name in ("group", *Runs._fields)}
    for part in np.split(order, cuts[1:]) if len(order) else ():
        sizes = runs.sizes[part]
        place = np.repeat(firsts[part] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        columns["group"].append(int(groups[part[0]]))
        columns["hashes"].append(runs.hashes[place].astype("<u8").tobytes())
        columns["sizes"].append(sizes.astype("<i4").tobytes())
        columns["keys"].append(runs.keys[part].astype("<i8").tobytes())
        columns["starts"].append(runs.starts[part].astype("<i4").tobytes())
        columns["weights"].append(runs.weights[part].astype("<i1").tobytes())
    types = [pa.int32()] + [pa.binary()] * 5
    return pa.RecordBatch.from_arrays([pa.array(columns[name], kind) for name, kind in zip(
        ("group", "hashes", "sizes", "keys", "starts", "weights"), types)], ["group", "hashes", "sizes", "keys", "starts", "weights"])


def unpack(group: pa.Table) -> Runs:
    """All runs of one group."""
    types = {"hashes": "<u8", "sizes": "<i4", "keys": "<i8", "starts": "<i4", "weights": "<i1"}
    return Runs(**{name: np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in group.column(name)]) for name, kind in types.items()})


def times_seen(runs: Runs) -> np.ndarray:
    """For each hash of the runs, the weights of all equal ones together."""
    order = np.argsort(runs.hashes)
    ordered = runs.hashes[order]
    first = np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)]
    weights = np.repeat(runs.weights.astype(np.int32), runs.sizes)[order]
    total = np.add.reduceat(weights, np.flatnonzero(first), dtype=np.int32) if len(order) else np.zeros(0, np.int32)
    seen = np.empty(len(order), np.int32)
    seen[order] = total[np.cumsum(first, dtype=np.int32) - 1]
    return seen
