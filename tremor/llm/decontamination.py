"""Benchmark texts that stand word for word in training documents.

Every block of documents gets a suffix array: the places from which a benchmark text could start, sorted
by the words that follow. Places whose next words no benchmark text has are left out beforehand, which
changes no match. Each suffix of each benchmark text is then looked up by binary search. A match is a
window of 13 consecutive words, or a whole item of fewer; matches that follow each other join into the
longest verbatim spans.

Benchmark texts travel to all tasks, in parts of bounded size that are searched one after the other.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.llm.words import NOT_ALPHANUMERIC, Tokens, blocks, tokenize

WINDOW = 13
PART_BYTES = 8 << 20
FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<start: int, end: int>>"
_FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])


def _following(numbers: np.ndarray, places: np.ndarray, ahead: np.ndarray, window: int) -> np.ndarray:
    """The next words from each place as keys of fixed width that sort like the words; ``ahead`` says how many there are."""
    words = np.zeros((len(places), window), ">u4")
    for k in range(window):
        inside = ahead > k
        words[inside, k] = numbers[places[inside] + k]
    return words.view(f"S{4 * window}").ravel()


class ItemWindows:
    """Distinct windows of the benchmark texts as sorted keys of fixed width, and the items that have each."""

    def __init__(self, ids: list[str], texts: list[str | None], window: int = WINDOW):
        tokens = tokenize(pa.array(texts, pa.string()), NOT_ALPHANUMERIC, lower=True)
        self.window, self.ids = window, ids
        self.words = np.unique(tokens.hashes)
        numbers = np.searchsorted(self.words, tokens.hashes) + 1
        item_of = np.repeat(np.arange(len(ids)), np.diff(tokens.first))
        place = np.arange(len(numbers))
        ahead = tokens.first[item_of + 1] - place
        starts = np.flatnonzero((ahead >= window) | (place == tokens.first[item_of]))
        ahead, item_of = np.minimum(ahead[starts], window), item_of[starts]
        self.keys, index, key_of = np.unique(_following(numbers, starts, ahead, window), return_index=True, return_inverse=True)
        self.sizes = ahead[index]
        owned = np.unique(key_of * max(len(ids), 1) + item_of)
        self.owners = (owned % max(len(ids), 1)).astype(np.int32)
        self.first_owner = np.searchsorted(owned // max(len(ids), 1), np.arange(len(self.keys) + 1))
        # A shorter window is a prefix: its places end before the greatest key that starts with it.
        self.short = np.flatnonzero(self.sizes < window)
        ends = self.keys[self.short].view(">u4").reshape(-1, window).copy()
        ends[np.arange(window) >= self.sizes[self.short, None]] = 0xFFFFFFFF
        self.short_ends = ends.view(self.keys.dtype).ravel()

    def items(self, which: int) -> list[str]:
        """Ids of the items that have a window."""
        return [self.ids[k] for k in self.owners[self.first_owner[which]:self.first_owner[which + 1]].tolist()]

    def occurrences(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Places in a block of documents where a window starts, and which window it is."""
        n = len(tokens.hashes)
        if not n or not len(self.keys):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        numbers = np.searchsorted(self.words, tokens.hashes).astype(np.int64)
        numbers[numbers == len(self.words)] = 0
        numbers = np.where(self.words[numbers] == tokens.hashes, numbers + 1, 0)
        # How many words from each place on are known and belong to the same document.
        stops = np.union1d(np.flatnonzero(numbers == 0), tokens.first[1:])
        ahead = stops[np.searchsorted(stops, np.arange(n), "right")] - np.arange(n) if len(stops) else np.zeros(n, np.int64)
        ahead[numbers == 0] = 0
        places = np.flatnonzero(ahead >= self.sizes.min())
        suffixes = _following(numbers, places, ahead[places], self.window)
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        first, last = np.searchsorted(suffixes, self.keys, "left"), np.searchsorted(suffixes, self.keys, "right")
        last[self.short] = np.searchsorted(suffixes, self.short_ends, "right")
        found = np.flatnonzero(last > first)
        size = (last - first)[found]
        rank = np.repeat(first[found] - np.cumsum(size) + size, size) + np.arange(size.sum())
        return places[order[rank]], np.repeat(found, size)


def _search(text: Column, earlier: Column, windows: ItemWindows) -> Column:
    """Matches of one part of the benchmark, added to those of earlier parts."""

    @F.arrow_udf(FOUND)
    def found(texts: pa.Array, before: pa.Array) -> pa.Array:
        rows = []
        for row, block in blocks(texts):
            tokens = tokenize(block, NOT_ALPHANUMERIC, lower=True)
            at, window = windows.occurrences(tokens)
            n = len(tokens.hashes)
            edges = np.bincount(at, minlength=n + 1) - np.bincount(at + windows.sizes[window], minlength=n + 1)
            document = np.searchsorted(tokens.first, at, "right") - 1
            pairs = np.unique(np.stack([document, window]), axis=1) if len(at) else np.zeros((2, 0), np.int64)
            items: dict[int, set[str]] = {}
            for k, which in pairs.T.tolist():
                items.setdefault(k, set()).update(windows.items(which))
            for k in range(len(block)):
                old = before[row + k].as_py()
                for span in old["spans"] if old else ():
                    edges[tokens.first[k] + span["start"]] += 1
                    edges[tokens.first[k] + span["end"]] -= 1
                    items.setdefault(k, set()).update(old["items"])
            hit = np.cumsum(edges)[:n] > 0
            sums = np.append(0, np.cumsum(hit))
            counts = np.diff(tokens.first)
            hits = np.diff(sums[tokens.first])
            for k in range(len(block)):
                spans = []
                if hits[k]:
                    turns = np.flatnonzero(np.diff(np.concatenate([[0], hit[tokens.first[k]:tokens.first[k + 1]].astype(np.int8), [0]])))
                    spans = [{"start": a, "end": b} for a, b in turns.reshape(-1, 2).tolist()]
                rows.append({"n_words": counts[k], "n_hit": hits[k], "items": sorted(items.get(k, ())), "spans": spans})
        return pa.array(rows, _FOUND)

    return found(text, earlier)


def find_matches(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Add ``matches`` to every document: ``n_words``, ``n_hit``, ``items`` and ``spans`` (in words).

    ``benchmark`` has ``item_id`` and ``text``. A null text has no words, and an item without words matches
    nothing. Rows of one ``item_id`` are one item; rows without an id are left out.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna().distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / PART_BYTES))
    found = F.lit(None).cast(f"struct<{FOUND.replace(' long', ': long').replace(' array<', ': array<')}>")
    marked = documents.withColumn("matches", found)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        windows = ItemWindows([row.item_id for row in rows], [row.text for row in rows])
        marked = marked.withColumn("matches", _search(F.col(text), F.col("matches"), windows))
    return marked


def is_contaminated(matches: Column) -> Column:
    """At least one word in twenty belongs to a benchmark text."""
    return (matches["n_hit"] > 0) & (20 * matches["n_hit"] >= matches["n_words"])


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark text to speak of, with their own columns."""
    marked = find_matches(documents.select(F.struct("*").alias("row"), "text"), benchmark)
    return marked.where(~is_contaminated(F.col("matches"))).select("row.*")


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For every document, how much of it stands in benchmark texts, and in which."""
    found = F.col("matches")
    return find_matches(documents.select("doc_id", "text"), benchmark).select(
        "doc_id", found["n_words"].alias("n_words"), found["n_hit"].alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(found["items"]), ","), 256).alias("items_sha256"),
        is_contaminated(found).alias("contaminated"), found["spans"].alias("spans"))
