"""Passages that stand more than once in a corpus, found exactly and removed everywhere.

A window is a number of consecutive words of one text. Neighbouring windows that share their lowest-hashed
phrase stay together as one run, and the phrase decides which group counts the run, so equal windows meet
and a text sends few runs. A phrase that many texts share would crowd its group, so groups are measured
first, and the windows of crowded ones are counted one by one instead. Words of repeated windows are
removed, judged on the corpus as it came in. Equal texts have equal answers, so they are counted as one
text with a weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.llm.runs import PACKED, Runs, group_count, pack, small_side, times_seen, unpack
from tremor.llm.words import WHITE_SPACE, blocks, joined_words, mixed, tokenize, window_hashes
from tremor.session import shared_dir

WINDOW = 35
PHRASE = 12
#: Text whose windows are counted together. A run stays whole however many groups there are.
GROUP_BYTES = 4 << 20
#: Windows that one group counts at most. A word takes two bytes or more, so evenly filled groups stay below.
GROUP_WINDOWS = GROUP_BYTES // 2
#: A window with more than one in so many of all windows counted one by one is looked up by broadcast.
FREQUENT = 10_000


def _lowest(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` consecutive values."""
    lowest, span = values, 1
    while 2 * span <= size:
        lowest, span = np.minimum(lowest[:-span], lowest[span:]), 2 * span
    return np.minimum(lowest[:len(values) - size + 1], lowest[size - span:]) if span < size else lowest


def _window_runs(texts: pa.Array, keys: np.ndarray, window: int) -> tuple[Runs, np.ndarray]:
    """Runs of windows in a block of texts, and the phrase of each; equal texts are sent once, with weight 2."""
    tokens = tokenize(texts, WHITE_SPACE)
    _, first, copies = np.unique(keys, return_index=True, return_counts=True)
    weight = np.zeros(len(keys), np.int8)
    weight[first] = np.minimum(copies, 2)
    if len(tokens.hashes) < window:
        return Runs(*(np.zeros(0, np.int64) for _ in Runs._fields)), np.zeros(0, np.uint64)
    hashes = window_hashes(tokens.hashes, window)
    phrase = _lowest(window_hashes(tokens.hashes, PHRASE), window - PHRASE + 1)
    text_of = np.repeat(np.arange(len(keys)), np.diff(tokens.first))
    inside = (text_of[:len(hashes)] == text_of[window - 1:]) & (weight[text_of[:len(hashes)]] > 0)
    place = np.flatnonzero(inside)
    text_of, phrase = text_of[place], phrase[place]
    new = np.append(True, (text_of[1:] != text_of[:-1]) | (phrase[1:] != phrase[:-1]))[:len(place)]
    starts = np.flatnonzero(new)
    owner = text_of[starts]
    return Runs(hashes[place], np.diff(np.append(starts, len(place))), keys[owner],
                place[starts] - tokens.first[owner], weight[owner]), phrase[starts]


def _block_runs(batches: Iterator[pa.RecordBatch], window: int, groups: int) -> Iterator[tuple[Runs, np.ndarray]]:
    """Runs of every block of texts, and the group of each run."""
    for batch in batches:
        keys = batch.column("key").to_numpy()
        for row, block in blocks(batch.column("text")):
            runs, phrases = _window_runs(block, keys[row:row + len(block)], window)
            yield runs, (mixed(phrases) % np.uint64(groups)).astype(np.int64)


def _crowded_groups(keyed: DataFrame, window: int, groups: int) -> np.ndarray:
    """Groups that would have to count more than ``GROUP_WINDOWS`` windows."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(groups, np.int64)
        for runs, group in _block_runs(batches, window, groups):
            total += np.bincount(group, runs.sizes, groups).astype(np.int64)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"group": filled.astype(np.int32), "windows": total[filled]})

    sizes = keyed.mapInArrow(measure, "group int, windows long").groupBy("group").agg(F.sum("windows").alias("windows"))
    return np.array([row.group for row in sizes.where(F.col("windows") > GROUP_WINDOWS).select("group").collect()], np.int64)


def _sent_runs(keyed: DataFrame, window: int, groups: int, crowded: np.ndarray) -> DataFrame:
    """Packed runs for all groups but the crowded ones."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs, group in _block_runs(batches, window, groups):
            kept = ~np.isin(group, crowded)
            yield pack(Runs(runs.hashes[np.repeat(kept, runs.sizes)], *(column[kept] for column in runs[1:])), group[kept])

    return keyed.mapInArrow(send, PACKED)


def _crowded_spans(keyed: DataFrame, window: int, groups: int, crowded: np.ndarray) -> DataFrame:
    """``key`` and ``spans`` of repeated windows in crowded groups, counted with partial sums.

    Frequent windows, of which there are few, are looked up by broadcast, so no task gets all rows of one.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs, group in _block_runs(batches, window, groups):
            chosen = np.repeat(np.isin(group, crowded), runs.sizes)
            within = np.arange(len(runs.hashes)) - np.repeat(np.cumsum(runs.sizes) - runs.sizes, runs.sizes)
            each = lambda column: np.repeat(column, runs.sizes)[chosen]
            yield pa.RecordBatch.from_pydict({
                "hash": runs.hashes[chosen].view(np.int64), "key": each(runs.keys),
                "start": (each(runs.starts) + within[chosen]).astype(np.int32), "weight": each(runs.weights).astype(np.int32)})

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, starts = (batch.column(name).to_numpy() for name in ("key", "start"))
            first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (starts[1:] != starts[:-1] + 1))[:len(keys)])
            last = np.append(first[1:], len(keys))[:len(first)] - 1
            spans = np.stack([starts[first], starts[last] + window], axis=1).astype("<i4")
            yield pa.RecordBatch.from_pydict({"key": keys[first], "spans": pa.array([span.tobytes() for span in spans], pa.binary())})

    windows = keyed.mapInArrow(send, "hash long, key long, start int, weight int").checkpoint()
    again = windows.groupBy("hash").agg(F.sum("weight").alias("seen")).where("seen > 1").checkpoint()
    often = F.col("seen") > windows.count() / FREQUENT
    frequent = F.broadcast(again.where(often).select("hash"))
    found = windows.join(frequent, "hash", "left_semi").union(
        windows.join(frequent, "hash", "left_anti").join(again.where(~often).select("hash"), "hash", "left_semi"))
    return (found.select("key", "start").distinct().repartition("key").sortWithinPartitions("key", "start")
            .mapInArrow(join_up, "key long, spans binary"))


def repeated_spans(documents: DataFrame, window: int = WINDOW, text: str = "text") -> DataFrame:
    """Spans of words that repeated windows cover, by ``key``, the hash of the text they lie in.

    ``spans`` packs starts and ends, sorted by start, as 32-bit integers; spans may touch or overlap.
    """
    groups = group_count(documents, text, GROUP_BYTES)
    keyed = documents.select(F.xxhash64(text).alias("key"), F.col(text).alias("text")).where("text IS NOT NULL")
    crowded = _crowded_groups(keyed, window, groups)

    def find(group: pa.Table) -> pa.Table:
        runs = unpack(group)
        again = np.flatnonzero(times_seen(runs) > 1)
        run = np.searchsorted(np.cumsum(runs.sizes), again, "right")
        start = runs.starts[run] + again - (np.cumsum(runs.sizes) - runs.sizes)[run]
        new = np.append(True, (np.diff(run) != 0) | (np.diff(start) != 1))[:len(again)]
        end = start[np.append(new[1:], True)[:len(again)]] + window
        found = np.unique(np.stack([runs.keys[run[new]], start[new], end]), axis=1)
        keys, first = np.unique(found[0], return_index=True)
        spans = [part.T.astype("<i4").tobytes() for part in np.split(found[1:], first[1:], axis=1)] if len(keys) else []
        return pa.table({"key": pa.array(keys, pa.int64()), "spans": pa.array(spans, pa.binary())})

    found = _sent_runs(keyed, window, groups, crowded).groupBy("group").applyInArrow(find, "key long, spans binary")
    if len(crowded):
        found = found.union(_crowded_spans(keyed, window, groups, crowded))
    return found.groupBy("key").agg(F.collect_list("spans").alias("spans"))


def _without(text: Column, spans: Column) -> Column:
    """Struct of ``n_words``, ``n_removed`` and ``kept``, the other words joined by one space."""

    @F.arrow_udf("n_words long, n_removed long, kept string")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for block, spans in ((block, spans.slice(row, len(block))) for texts, spans in batches for row, block in blocks(texts)):
            tokens = tokenize(block, WHITE_SPACE)
            n = len(tokens.hashes)
            edges = np.zeros(n + 1, np.int64)
            for k, packed in enumerate(spans):
                if packed.is_valid:
                    both = np.concatenate([np.frombuffer(x.as_buffer(), "<i4").reshape(-1, 2) for x in packed.values]) + tokens.first[k]
                    np.add.at(edges, both[:, 0], 1)
                    np.add.at(edges, both[:, 1], -1)
            kept = np.cumsum(edges)[:n] == 0
            words = np.diff(tokens.first)
            removed = words - np.diff(np.append(0, np.cumsum(kept))[tokens.first])
            yield pa.StructArray.from_arrays([pa.array(words), pa.array(removed), pa.array(joined_words(tokens, kept), pa.string())],
                                             ["n_words", "n_removed", "kept"])

    return cut(text, spans)


def cut_repeats(documents: DataFrame, window: int = WINDOW, text: str = "text") -> DataFrame:
    """Every document as ``row``, with ``cut``: ``n_words``, ``n_removed`` and the ``kept`` words as one text.

    A null text has no words and keeps none.
    """
    shared_dir(documents.sparkSession)
    spans = repeated_spans(documents, window, text).checkpoint()
    size = spans.agg(F.sum(F.aggregate("spans", F.lit(24), lambda total, part: total + F.octet_length(part) + 8))).first()[0] or 0
    keyed = documents.select(F.struct("*").alias("row"), F.xxhash64(text).alias("key"))
    return keyed.join(small_side(spans, size), "key", "left").select("row", _without(F.col("row")[text], F.col("spans")).alias("cut"))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Documents without their repeated passages, in their own columns; ``n_chars`` follows the new text.

    Every row stays, in any number of copies; a text that only repeats others becomes empty. A text without
    repeats keeps its white space, and a null text stays null.
    """
    cut = cut_repeats(documents)
    text = F.when(F.col("cut.n_removed") > 0, F.col("cut.kept")).otherwise(F.col("row.text"))
    changed = cut.select("row", text.alias("text"))
    new = {"text": F.col("text")} | ({"n_chars": F.length("text").cast(documents.schema["n_chars"].dataType)} if "n_chars" in documents.columns else {})
    return changed.select(*(new.get(name, F.col("row")[name]).alias(name) for name in documents.columns))


def repeats_report(documents: DataFrame) -> DataFrame:
    """How many words of every document repeated passages take, and a digest of what is left."""
    return cut_repeats(documents.select("doc_id", "text")).select(
        "row.doc_id", "cut.n_words", "cut.n_removed", F.sha2("cut.kept", 256).alias("kept_sha256"))
