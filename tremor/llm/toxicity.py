"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over all words of the labelled examples, with document frequencies counted over the
whole corpus. The examples lie in an inverted index: a list of weights for each word. Lists of frequent words are
cut into blocks of examples, with the largest weight of each block; the short lists of all other words are read
whole. Together they bound the cosine that a text can reach in a block. Blocks of the highest bounds come first,
and only those that may still hold one of the nearest examples follow, so the neighbours are exact.

Neighbours vote with their cosines as weights. How large a share of toxic votes means a toxic text is learned
by asking the index about its own examples, each without itself. This also chooses the number of neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.llm.words import NOT_ALPHANUMERIC, blocks, tokenize

BLOCK = 32
#: Texts that are compared with a block together.
TOGETHER = 128
#: Numbers of neighbours to choose from.
NEIGHBOURS = (10, 20, 50, 100)


#: Places of a text's different words in the index, and how often each occurs.
Words = tuple[np.ndarray, np.ndarray]


class ExampleIndex:
    """Word lists of the labelled examples, in blocks with their largest weights."""

    def __init__(self, words: np.ndarray, idf: np.ndarray, examples: np.ndarray, labels: np.ndarray,
                 example_of: np.ndarray, word_of: np.ndarray, counts: np.ndarray):
        """``words`` is sorted; the last three arrays have an entry for each word of each example, in order of examples."""
        self.words, self.idf = words, idf
        weights = (1 + np.log(counts)) * idf[word_of]
        norms = np.sqrt(np.bincount(example_of, weights**2, len(examples)))
        # Examples with the same most frequent word are mostly of one language: as neighbours they give tight bounds.
        most = np.full(len(examples), -1)
        rising = np.argsort(counts, kind="stable")
        most[example_of[rising]] = word_of[rising]
        order = np.lexsort((examples, most))
        place = np.empty(len(examples), np.int64)
        place[order] = np.arange(len(examples))
        self.examples, self.labels = examples[order], labels[order].astype(float)

        entry_place = place[example_of]
        weights = (weights / np.maximum(norms[example_of], 1e-300)).astype(np.float32)
        spread = np.bincount(word_of, minlength=len(words))
        frequent = np.flatnonzero(spread > len(examples) / 32)
        #: Row of each frequent word in the blocks, or -1.
        self.row = np.full(len(words), -1)
        self.row[frequent] = np.arange(len(frequent))
        row, width = self.row[word_of], -(-len(examples) // BLOCK)
        self.lists = np.zeros((width, len(frequent), BLOCK), np.float32)
        self.lists[entry_place[row >= 0] // BLOCK, row[row >= 0], entry_place[row >= 0] % BLOCK] = weights[row >= 0]
        self.largest = np.ascontiguousarray(self.lists.max(axis=2).T)
        rare = np.flatnonzero(row < 0)
        rare = rare[np.argsort(word_of[rare], kind="stable")]
        #: Lists of the other words, one after the other, and where each starts.
        self.rare_place, self.rare_weight = entry_place[rare], weights[rare].astype(float)
        self.start = np.searchsorted(word_of[rare], np.arange(len(words) + 1))
        #: Share of toxic examples, the score of a text that shares no word with any.
        self.base = (self.labels.sum() + 1) / (len(labels) + 2)
        self.neighbours, self.line = NEIGHBOURS[0], (np.log(self.base / (1 - self.base)), 0.0)
        self._calibrate(place, example_of, word_of, counts)

    def nearest(self, texts: list[Words], k: int, without: np.ndarray | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text, places of the ``k`` examples of highest cosine above 0 and these cosines.

        Cosines equal to six digits are a tie, which the lower id wins. ``without`` has the place of an example
        to leave out for each text.
        """
        queries = np.zeros((len(texts), len(self.largest)), np.float32)
        partial = np.zeros((len(texts), len(self.lists), BLOCK), np.float32)
        for text, (word_of, counts) in enumerate(texts):
            query = (1 + np.log(counts)) * self.idf[word_of]
            query = (query / np.sqrt(np.square(query).sum())).astype(np.float32)
            row = self.row[word_of]
            queries[text, row[row >= 0]] = query[row >= 0]
            rare, query = word_of[row < 0], query[row < 0]
            entries, of = _ranges(self.start[rare], self.start[rare + 1])
            partial[text] = np.bincount(self.rare_place[entries], query[of] * self.rare_weight[entries], partial[0].size).reshape(-1, BLOCK)

        bounds, cosines = partial.max(axis=2) + queries @ self.largest, np.zeros_like(partial)

        def visit(chosen: np.ndarray) -> None:
            for block in np.flatnonzero(chosen.any(axis=0)):
                at = np.flatnonzero(chosen[:, block])
                cosines[at, block] = partial[at, block] + queries[at] @ self.lists[block]
            if without is not None:
                cosines[np.arange(len(texts)), without // BLOCK, without % BLOCK] = 0

        first = np.argsort(-bounds, axis=1, kind="stable")[:, :-(-2 * k // BLOCK)]
        chosen = np.zeros(bounds.shape, bool)
        np.put_along_axis(chosen, first, True, axis=1)
        visit(chosen)
        seen = np.take_along_axis(cosines, first[:, :, None], axis=1).reshape(len(texts), -1)
        least = np.partition(seen, -k, axis=1)[:, -k] if k <= seen.shape[1] else np.zeros(len(texts), np.float32)
        visit(~chosen & (bounds >= least[:, None] - 1e-5))

        results = []
        for reached, low in zip(cosines.reshape(len(texts), -1), least):
            found = np.flatnonzero(reached > max(low - 1e-5, 1e-7))
            near = np.round(reached[found].astype(float), 6)
            best = np.lexsort((self.examples[found], -near))[:k]
            results.append((found[best], near[best]))
        return results

    def score(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """Chance that a text with these neighbours is toxic."""
        if not cosines.sum() > 0:
            return float(self.base)
        constant, slope = self.line
        return float(1 / (1 + np.exp(-constant - slope * (cosines @ self.labels[found]) / cosines.sum())))

    def _calibrate(self, place: np.ndarray, example_of: np.ndarray, word_of: np.ndarray, counts: np.ndarray) -> None:
        """Choose the number of neighbours, and the line from votes to log odds, that fit the examples best."""
        cuts = np.searchsorted(example_of, np.arange(len(place) + 1))
        votes, labels = [], []
        filled = np.flatnonzero(cuts[1:] > cuts[:-1])
        for some in np.split(filled, range(TOGETHER, len(filled), TOGETHER)):
            texts = [(word_of[cuts[k]:cuts[k + 1]], counts[cuts[k]:cuts[k + 1]]) for k in some]
            for example, (found, cosines) in zip(some, self.nearest(texts, NEIGHBOURS[-1], place[some]) if texts else []):
                if len(found) and cosines[0] > 0:
                    at = np.minimum(NEIGHBOURS, len(found)) - 1
                    votes.append(np.cumsum(cosines * self.labels[found])[at] / np.cumsum(cosines)[at])
                    labels.append(self.labels[place[example]])
        best = -np.inf
        for k, shares in zip(NEIGHBOURS, np.transpose(votes)):
            line, fit = _logistic(shares, np.array(labels))
            if line[1] > 0 and fit > best + 1e-9:
                best, self.neighbours, self.line = fit, k, line


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of several ranges, and the range of each."""
    sizes = ends - starts
    of = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(of)) + (starts - np.cumsum(sizes) + sizes)[of], of


def _logistic(shares: np.ndarray, labels: np.ndarray) -> tuple[tuple[float, float], float]:
    """Constant and slope of a logistic regression, held finite by a weak prior, and its log likelihood."""
    inputs, line = np.column_stack((np.ones(len(shares)), shares)), np.zeros(2)

    def fit(line: np.ndarray) -> float:
        return float(-np.logaddexp(0, (1 - 2 * labels) * (inputs @ line)).sum() - 0.5e-3 * line @ line)

    for _ in range(50):
        chance = 1 / (1 + np.exp(-inputs @ line))
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, inputs.T @ (labels - chance) - 1e-3 * line)
        while fit(line + step) < fit(line) and np.abs(step).max() > 1e-9:
            step /= 2
        line = line + step
        if np.abs(step).max() < 1e-9:
            break
    return (float(line[0]), float(line[1])), fit(line)


def _distinct_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each text, its row, the hashes of its different words in order and how often each occurs."""
    for row, block in blocks(texts):
        tokens = tokenize(block, NOT_ALPHANUMERIC, lower=True)
        for k, (start, end) in enumerate(zip(tokens.first, tokens.first[1:])):
            yield row + k, *np.unique(tokens.hashes[start:end], return_counts=True)


def _known_words(texts: pa.Array, words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """As above, with the places in ``words`` of those words that stand there."""
    for row, found, counts in _distinct_words(texts):
        at = np.minimum(np.searchsorted(words, found), max(len(words) - 1, 0))
        known = np.flatnonzero(words[at] == found) if len(words) else at[:0]
        yield row, at[known], counts[known]


def build_index(documents: DataFrame, labels: DataFrame, max_examples: int = 8000) -> ExampleIndex:
    """Index of at most ``max_examples`` labelled documents, those of lowest hash of ``doc_id``, over all their words.

    ``labels`` has ``doc_id`` and ``toxic``. Null labels and ids and documents without text are left out; of
    several labels of an id the highest counts, of several texts the first in order. Document frequencies are
    counted over all of ``documents``. The words and counts of the examples pass through Spark's driver.
    """
    chosen = (labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    examples = (documents.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
                .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"), F.min("text").alias("text")))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(words.view(np.int64), counts) for _, words, counts in _distinct_words(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.array([words for words, _ in found], pa.list_(pa.int64())),
                 pa.array([counts for _, counts in found], pa.list_(pa.int64()))], ["doc_id", "toxic", "words", "counts"])

    kept = examples.mapInArrow(described, "doc_id long, toxic int, words array<long>, counts array<long>").toArrow().sort_by("doc_id")
    listed = kept["words"].combine_chunks()
    hashes = listed.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    words, word_of = np.unique(hashes, return_inverse=True)
    example_of = np.repeat(np.arange(len(kept)), listed.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
    counts = kept["counts"].combine_chunks().flatten().to_numpy(zero_copy_only=False)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words) + 1, np.int64)
        for batch in batches:
            for _, at, _ in _known_words(batch.column("text"), words):
                total[at] += 1
            total[-1] += len(batch)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"word": seen, "n": total[seen]})

    counted = documents.select("text").mapInArrow(frequencies, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.ones(len(words) + 1)
    frequency[counted["word"].to_numpy()] = counted["n"].to_numpy()
    idf = np.log((1 + frequency[-1]) / frequency[:-1])
    return ExampleIndex(words, idf, kept["doc_id"].to_numpy(), kept["toxic"].to_numpy(), example_of, word_of, counts)


def toxicity(text: Column, index: ExampleIndex, evidence: int = 10) -> Column:
    """Struct of ``score`` and the evidence: ``examples`` (ids of the nearest, in order) and their ``cosines``.

    A text that shares no word with any example, an empty or null one too, gets the share of toxic examples
    as its score, and no evidence.
    """

    @F.arrow_udf("score double, examples array<long>, cosines array<float>")
    def judged(texts: pa.Array) -> pa.Array:
        scores, examples, cosines = np.full(len(texts), index.base), [[]] * len(texts), [[]] * len(texts)
        comparable = ((row, (at, counts)) for row, at, counts in _known_words(texts, index.words) if len(at))
        while some := list(islice(comparable, TOGETHER)):
            for (row, _), (found, near) in zip(some, index.nearest([words for _, words in some], index.neighbours)):
                scores[row] = index.score(found, near)
                examples[row], cosines[row] = index.examples[found[:evidence]], near[:evidence].astype(np.float32)
        return pa.StructArray.from_arrays(
            [pa.array(scores), pa.array(examples, pa.list_(pa.int64())), pa.array(cosines, pa.list_(pa.float32()))],
            ["score", "examples", "cosines"])

    return judged(text)


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels.

    Documents whose checksum can be divided by 5 are held out: their labels are never read.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    index = build_index(documents, labels.where(~held_out))
    judged = documents.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), index).alias("found"))
    return judged.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                         "found.examples", "found.cosines")
