"""Shards of nearly equal size by sampled splitters.

Records are ordered by a hash of their text, so equal texts are neighbours. A sample drawn in proportion
to size gives the quantiles that cut this order into many ranges of about equal bytes. The ranges are
then measured exactly, overfull ones are cut again, and the ranges go to the shards, largest first, each
to the shard with the fewest bytes. A group of equal texts stays in one shard unless it holds more than a
shard's fair share of all bytes.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremor.session import shared_dir

RANGES_PER_SHARD = 128
SAMPLES_PER_RANGE = 16
MAX_RANGE_BYTES = 1 << 32
#: Rows that are numbered together, about; a range of very short texts can hold many more.
SLICE_ROWS = 1 << 18


def _range_of(key: Column, splitters: np.ndarray) -> Column:
    """How many splitters are not above a key."""

    @F.arrow_udf("int")
    def place(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(splitters, keys.to_numpy(zero_copy_only=False), "right").astype(np.int32))

    return place(key)


def _splitters(records: DataFrame, ranges: int, total: int) -> set[int]:
    """Keys that cut the records, of ``total`` bytes, into ranges of about equal bytes, from a sample weighted by size.

    The sample takes the records of lowest -log(u) / size, with u from a hash, so it can be repeated. A key
    that fills a quantile by itself gets a range of its own. About four times as many records as wanted pass
    a first filter, however many tasks there are, so few rows reach Spark's driver.
    """
    wanted = SAMPLES_PER_RANGE * ranges
    chance = (F.xxhash64("key", "tie").cast("double") + 2.0**63 + 1) / 2.0**64
    drawn = -F.log(chance) / F.col("size")
    rows = records.where(drawn <= 4 * wanted / max(total, 1)).orderBy(drawn, "key").limit(wanted).select("key").collect()
    keys = np.sort(np.array([row.key for row in rows], np.int64))
    cuts = keys[[len(keys) * k // ranges for k in range(1, ranges)]].tolist() if len(keys) else []
    alone = {cut for cut, following in zip(cuts, cuts[1:]) if cut == following}
    return set(cuts) | {cut + 1 for cut in alone if cut < 2**63 - 1}


def assign_shards(documents: DataFrame, shards: int = 8, text: str = "text") -> DataFrame:
    """Shard and slot of every document, with its ``size`` (UTF-8 bytes of the text plus 1).

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` from 0 and ``slot``, which counts a shard's rows
    from 0 without gaps. A null text has no bytes. Rows that are equal in all respects take any of their
    slots.
    """
    shared_dir(documents.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    records = documents.select(
        "doc_id", (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"),
        F.xxhash64(body).alias("key"), F.xxhash64("doc_id").alias("tie")).checkpoint()
    total = records.agg(F.sum("size")).first()[0] or 0
    ranges = max(shards * RANGES_PER_SHARD, math.ceil(total / MAX_RANGE_BYTES))
    target = max(total / ranges, 1)

    cuts = _splitters(records, ranges, total)
    while True:
        splitters = np.array(sorted(cuts), np.int64)
        ranged = records.withColumn("range", _range_of(F.col("key"), splitters))
        measured = ranged.groupBy("range").agg(F.sum("size").alias("size"), F.min("key").alias("low"), F.max("key").alias("high")).collect()
        overfull = [row for row in measured if row["size"] > 2 * target and row.low < row.high]
        if not overfull:
            break
        inside = ranged.where(F.col("range").isin([row.range for row in overfull]))
        left = sum(row["size"] for row in overfull)
        more = _splitters(inside, math.ceil(2 * left / target), left)
        cuts |= more | {row.high for row in overfull}

    pieces = {row.range: math.ceil(row["size"] / target) for row in measured if row["size"] > total / shards}
    wide = documents.sparkSession.createDataFrame([(k, n) for k, n in pieces.items()], "range int, pieces int")
    parts = ranged.join(F.broadcast(wide), "range", "left").withColumn("piece", F.pmod("tie", F.coalesce("pieces", F.lit(1))).cast("int"))
    counted = parts.groupBy("range", "piece").agg(F.sum("size"), F.count("*").alias("rows")).collect()
    slices = documents.sparkSession.createDataFrame(
        [(row.range, row.piece, math.ceil(row.rows / SLICE_ROWS)) for row in counted if row.rows > SLICE_ROWS], "range int, piece int, slices int")
    sliced = (parts.join(F.broadcast(slices), ["range", "piece"], "left")
              .withColumn("slice", F.pmod(F.xxhash64("tie", "key"), F.coalesce("slices", F.lit(1))).cast("int")))
    rows = sliced.where("slices IS NOT NULL").groupBy("range", "piece", "slice").count().collect() if slices.count() else []
    places = documents.sparkSession.createDataFrame(_slice_starts(_pack(counted, shards), rows),
                                                    "range int, piece int, slice int, shard int, before long")
    order = Window.partitionBy("range", "piece", "slice").orderBy("key", "tie", "doc_id")
    return (sliced.withColumn("place", F.row_number().over(order)).join(F.broadcast(places), ["range", "piece", "slice"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot")))


def _pack(parts: list, shards: int) -> list[tuple[int, int, int, int]]:
    """Give each part, largest first, to the lightest shard; with the rows that the shard had before it."""
    loads = [(0, 0, shard) for shard in range(shards)]
    placed = []
    for part, piece, size, rows in sorted(parts, key=lambda row: (-row[2], row[0], row[1])):
        load, before, shard = heapq.heappop(loads)
        placed.append((part, piece, shard, before))
        heapq.heappush(loads, (load + size, before + rows, shard))
    return placed


def _slice_starts(placed: list[tuple[int, int, int, int]], rows: list) -> list[tuple[int, int, int, int, int]]:
    """Shard of each slice and the rows before it there; a part without counted slices is one slice."""
    sizes: dict[tuple[int, int], list] = {}
    for part, piece, number, count in sorted(rows):
        sizes.setdefault((part, piece), []).append((number, count))
    starts = []
    for part, piece, shard, before in placed:
        for number, count in sizes.get((part, piece), [(0, 0)]):
            starts.append((part, piece, number, shard, before))
            before += count
    return starts


def write_shards(documents: DataFrame, path: str, shards: int = 8) -> None:
    """Write the documents as Parquet, one folder for each shard; ``doc_id`` must be unique."""
    assigned = assign_shards(documents, shards).select("doc_id", "shard", "slot")
    (documents.drop("shard", "slot").join(assigned, "doc_id").repartition("shard", F.floor(F.col("slot") / 100_000))
     .write.partitionBy("shard").parquet(path))


def shard_documents(documents: DataFrame) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return assign_shards(documents).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
