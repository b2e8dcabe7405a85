"""Stretches of text that repeat themselves word for word, found on a grammar of the text.

A run is a stretch of consecutive words with a smallest period, long enough to hold the period several
times, that no neighbouring word extends. The words of a block of texts are compressed by Re-Pair: the most
frequent pair of neighbours becomes one new symbol, until every text is a single symbol. Here one pass
replaces every pair that is more frequent than the pairs it overlaps, so a text takes about as many passes
as its length has digits in base two.

Every run crosses the boundary between the two halves of the smallest symbol that holds it. So each distinct
symbol is searched once for runs across its boundary. They are carried over to all places where the symbol
stands, and runs that lie inside a longer one of the same period are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.llm.words import WHITE_SPACE, blocks, joined_words, mixed, tokenize

#: How often a run holds its period at least, and how many words it has at least.
REPEATS = 4
LENGTH = 6
#: Text that is compressed together.
BLOCK_BYTES = 2 << 20
#: Pairs of symbol and period that are tried together.
TRIALS = 1 << 20

_PRIMES = np.array([2**31 - 1, 2**31 - 19])[:, None]
_BASES = np.array([1_186_583_917, 911_382_323])[:, None]


class Passages:
    """Compares any two passages of the same words in constant time, by sums of powers under two primes."""

    def __init__(self, words: np.ndarray):
        self.powers = np.ones((2, 1), np.int64)
        step = _BASES
        while self.powers.shape[1] <= len(words):
            self.powers = np.concatenate([self.powers, self.powers * step % _PRIMES], axis=1)
            step = step * step % _PRIMES
        terms = (mixed(words.astype(np.uint64) + np.uint64(1)) >> np.uint64(34)).astype(np.int64) * self.powers[:, :len(words)] % _PRIMES
        self.sums = np.zeros((2, len(words) + 1), np.int64)
        np.cumsum(terms, axis=1, out=self.sums[:, 1:])

    def equal(self, start: np.ndarray, shift: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the words from ``start`` on equal those ``shift`` further on."""
        first, second = ((self.sums[:, at + size] - self.sums[:, at]) % _PRIMES for at in (start, start + shift))
        return (first * self.powers[:, shift] % _PRIMES == second).all(axis=0)

    def reach(self, start: np.ndarray, shift: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words, ``most`` at most, equal those ``shift`` further on, counted from ``start`` on or back."""
        found = np.zeros(len(start), np.int64)
        step = 1 << int(most.max(initial=0)).bit_length()
        while step := step >> 1:
            fits = np.flatnonzero(found + step <= most)
            begin = start[fits] - found[fits] - step if back else start[fits] + found[fits]
            found[fits] += step * self.equal(begin, shift[fits], np.full(len(fits), step))
        return found


def _boundary_runs(words: np.ndarray, passages: Passages, first: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Runs across ``middle`` in each stretch from ``first`` to ``end``: number of the stretch, start, end, period.

    One side of the boundary holds half of a run, so two periods next to the boundary are equal there.
    """
    found = [np.zeros((4, 0), np.int64)]
    for side, room in ((-1, middle - first), (1, end - middle)):
        periods = np.minimum(room // (REPEATS // 2), (end - first) // REPEATS)
        tried = np.cumsum(periods)
        at = 0
        while at < len(first):
            stop = max(at + 1, int(np.searchsorted(tried, (tried[at - 1] if at else 0) + TRIALS, "right")))
            size = periods[at:stop]
            of = np.repeat(np.arange(at, stop), size)
            period = np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size) + 1
            edge = middle[of] - (side < 0)
            likely = words[edge] == words[edge + side * period]
            of, period = of[likely], period[likely]
            core = middle[of] - 2 * period if side < 0 else middle[of]
            same = passages.equal(core, period, period)
            of, period, core = of[same], period[same], core[same]
            start = core - passages.reach(core, period, core - first[of], back=True)
            stretch = core + period + passages.reach(core, period, end[of] - core - period)
            long = stretch - start >= np.maximum(LENGTH, REPEATS * period)
            found.append(np.stack([of, start, stretch, period])[:, long])
            at = stop
    runs = np.concatenate(found, axis=1)
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, np.append(True, (runs[:3, 1:] != runs[:3, :-1]).any(axis=0))[:runs.shape[1]]]  # the smallest period counts


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All runs of several texts as rows of start, end and period, sorted by start, then period.

    ``words`` holds a number for each word, ``first`` where each text starts and, at last, where the last one ends.
    """
    found = [np.zeros((3, 0), np.int64)]
    passages = Passages(words)
    symbols, starts = words.astype(np.int64), np.arange(len(words))
    ends, text = starts + 1, np.repeat(np.arange(len(first) - 1), np.diff(first))
    names = int(words.max(initial=0)) + 1
    while True:
        unfinished = np.append(text[1:] == text[:-1], False)[:len(text)]  # a text's last symbol begins no pair
        unfinished[1:] |= unfinished[:-1].copy()
        symbols, starts, ends, text = symbols[unfinished], starts[unfinished], ends[unfinished], text[unfinished]
        if not len(text):
            break
        pair = np.flatnonzero(text[1:] == text[:-1])
        kinds, kind, count = np.unique(symbols[pair] << 32 | symbols[pair + 1], return_inverse=True, return_counts=True)
        strength = np.zeros(len(kinds), np.int64)
        strength[np.lexsort((mixed(kinds.view(np.uint64)), count))] = np.arange(1, len(kinds) + 1)
        rank = np.zeros(len(text) + 1, np.int64)
        rank[pair] = strength[kind]
        # Equal ranks in a row are the same word again and again: every other pair from the left is taken.
        chain = np.flatnonzero(np.append(True, rank[1:] != rank[:-1]))
        level = rank[chain]
        wins = (level > np.append(0, level[:-1])) & (level > np.append(level[1:], 0))
        size = np.diff(np.append(chain, len(rank)))
        within = np.arange(len(rank)) - np.repeat(chain, size)
        chosen = np.flatnonzero(np.repeat(wins, size) & (within % 2 == 0))

        _, example, name = np.unique(rank[chosen], return_index=True, return_inverse=True)
        sample = chosen[example]
        long = np.flatnonzero(ends[sample + 1] - starts[sample] >= LENGTH)
        sample = sample[long]
        runs = _boundary_runs(words, passages, starts[sample], ends[sample], ends[sample + 1])
        if runs.shape[1]:  # from the examples to all places of the same symbols
            of = long[runs[0]]
            places = np.argsort(name, kind="stable")
            many = np.bincount(name)[of]
            place = np.repeat((np.searchsorted(name[places], of)), many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            moved = np.repeat(runs[1:], many, axis=1)
            moved[:2] += starts[chosen[places[place]]] - np.repeat(starts[sample[runs[0]]], many)
            found.append(moved)

        symbols[chosen] = names + name
        names += len(example)
        ends[chosen] = ends[chosen + 1]
        kept = np.ones(len(text), bool)
        kept[chosen + 1] = False
        symbols, starts, ends, text = symbols[kept], starts[kept], ends[kept], text[kept]

    start, end, period = np.concatenate(found, axis=1)
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = period * (len(words) + 1) + end
    new = np.append(True, reach[1:] > np.maximum.accumulate(reach)[:-1])[:len(reach)]
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return np.stack([start, end, period])[:, order]


def runs_and_rest(text: Column) -> Column:
    """Struct of ``runs`` (``start``, ``length`` and ``period`` in words) and ``collapsed``, the text with each run's first period alone.

    Runs are sorted by start, then period. The words left are joined by one space. A null text has no words.
    """

    @F.arrow_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in (block for texts in batches for _, block in blocks(texts, BLOCK_BYTES)):
            tokens = tokenize(block, WHITE_SPACE)
            start, end, period = find_runs(np.unique(tokens.hashes, return_inverse=True)[1], tokens.first)
            edges = np.zeros(len(tokens.hashes) + 1, np.int64)
            np.add.at(edges, start + period, 1)
            np.add.at(edges, end, -1)
            cuts = np.searchsorted(start, tokens.first)
            texts_of = np.repeat(np.arange(len(block)), np.diff(cuts))
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - tokens.first[texts_of], end - start, period)], ["start", "length", "period"])
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), runs), pa.array(joined_words(tokens, np.cumsum(edges)[:-1] == 0), pa.string())],
                ["runs", "collapsed"])

    return search(text)


def runs_report(documents: DataFrame, text: str = "text") -> DataFrame:
    """Runs of every document: their number, the one that repeats its period most often, and digests of all runs and of the text without them.

    ``start``, ``length``, ``period`` and ``exponent_milli`` are null without a run; of equally strong runs, the
    first one counts, then the one of the shorter period. Repeated rows are kept, whatever their ``doc_id``.
    """
    found = documents.select("doc_id", runs_and_rest(F.col(text)).alias("found")).select("doc_id", "found.*")
    stronger = lambda best, run: F.when(best["period"].isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    top = found.withColumn("top", F.aggregate("runs", none, stronger))
    return top.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
