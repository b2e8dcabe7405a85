"""Language identification by prediction by partial matching.

Each language has a context tree over bytes, up to three bytes deep, with the counts of a training
sample. The tree predicts the next byte from the longest context it knows; if the byte never followed
that context, it pays an escape and goes to the next shorter one, down to a uniform guess. The cost of
a whole text under the frozen counts is an exact code length in bits, and the language that codes the
text shortest is the answer. Code lengths depend on four bytes at a time, so a task looks up each
distinct run of four bytes once per block of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremor.llm.words import blocks, text_bytes

DEPTH = 3
#: Bytes whose contexts a task looks up together; it needs about 50 times as much memory.
PIECE_BYTES = 1 << 20
UNDETERMINED = "und"


class ContextTree:
    """Counts of bytes after contexts of three to no bytes, as sorted arrays, one level per length."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.levels = []
        for depth in range(DEPTH, -1, -1):
            seen, where = np.unique(grams & np.uint32(2**(8 * depth + 8) - 1), return_inverse=True)
            times = np.bincount(where, counts)
            contexts, where = np.unique(seen >> np.uint32(8), return_inverse=True)
            self.levels.append((depth, seen, times, contexts, np.bincount(where, times), np.bincount(where)))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Code length of the last byte of each four-byte run, given the three before it."""
        chance = np.full(len(grams), 1 / 256)
        settled = np.zeros(len(grams), bool)
        escape = np.ones(len(grams))
        for depth, seen, times, contexts, total, kinds in self.levels:
            key = grams & np.uint32(2**(8 * depth + 8) - 1)
            at = np.minimum(np.searchsorted(contexts, key >> np.uint32(8)), len(contexts) - 1)
            known = ~settled & (contexts[at] == key >> np.uint32(8))
            mass = total[at] + kinds[at]
            follow = np.minimum(np.searchsorted(seen, key), len(seen) - 1)
            hit = known & (seen[follow] == key)
            chance[hit] = (escape * times[follow] / mass)[hit]
            settled |= hit
            escape[known & ~hit] *= (kinds[at] / mass)[known & ~hit]
        chance[~settled] *= escape[~settled]
        return -np.log2(chance)


def byte_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts with the three before it as one number, and where each text starts.

    Before a text's first byte stand zeros.
    """
    data, offsets = text_bytes(texts)
    data = data[offsets[0]:offsets[-1]].astype(np.uint32)
    starts = offsets - offsets[0]
    runs = data.copy()
    for back in range(1, DEPTH + 1):
        earlier = np.zeros_like(data)
        earlier[back:] = data[:-back] if len(data) > back else 0
        for k in range(back):
            first = starts[:-1] + k
            earlier[first[first < starts[1:]]] = 0
        runs |= earlier << np.uint32(8 * back)
    return runs, starts


def train(labelled: DataFrame, rows_per_language: int = 2000, text: str = "text", lang: str = "lang") -> dict[str, ContextTree]:
    """Context trees from at most ``rows_per_language`` whole texts of each language.

    Rows without text or language are left out. The sample is drawn by a hash of the text, so it is the
    same however the rows are partitioned.
    """
    usable = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text != '' AND lang IS NOT NULL")
    keys = usable.select("lang", F.xxhash64("text").alias("key")).distinct()
    order = Window.partitionBy("lang").orderBy("key")
    chosen = keys.withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows_per_language).drop("place")
    sample = usable.withColumn("key", F.xxhash64("text")).join(F.broadcast(chosen), ["lang", "key"]).dropDuplicates(["lang", "key"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for row, block in blocks(batch.column("text")):
                runs, starts = byte_runs(block)
                of = np.repeat(langs[row:row + len(block)], np.diff(starts))
                for name in set(of):
                    grams, n = np.unique(runs[of == name], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": [name] * len(grams), "gram": grams.astype(np.int64), "n": n})

    grams = (sample.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    return {name: ContextTree(of["gram"].to_numpy().astype(np.uint32), of["n"].to_numpy())
            for name, of in sorted(grams.groupby("lang"), key=lambda x: x[0])}


def identify(text: Column, trees: dict[str, ContextTree]) -> Column:
    """Struct of ``lang_pred``, ``score`` and ``bits`` (code length of the whole text) for a text column.

    ``score`` is the share of the best language in the probabilities that all trees give the text. With
    no letter in the text, or none at all, the language is ``und`` and the score 0. If two languages code
    a text equally short, the first by name wins.
    """
    names = np.array(list(trees) or [UNDETERMINED], object)

    @F.arrow_udf("lang_pred string, score double, bits double")
    def shortest(texts: pa.Array) -> pa.Array:
        parts = []
        for _, block in blocks(texts, PIECE_BYTES):
            runs, starts = byte_runs(block)
            bits = np.zeros((len(trees) or 1, len(block)))
            full = np.flatnonzero(np.diff(starts))
            for at in range(0, len(runs), PIECE_BYTES):  # only a text with a block of its own takes several turns
                grams, where = np.unique(runs[at:at + PIECE_BYTES], return_inverse=True)
                for k, tree in enumerate(trees.values()):
                    bits[k, full] += np.add.reduceat(tree.bits(grams)[where], starts[full] if at == 0 else [0])
            best = bits.argmin(axis=0)
            least = bits.min(axis=0)
            share = 1 / np.exp2(np.maximum(least - bits, -1000)).sum(axis=0)
            parts.append(pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(share), pa.array(least)],
                                                    ["lang_pred", "score", "bits"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
            [("lang_pred", pa.string()), ("score", pa.float64()), ("bits", pa.float64())]))

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("bits"))
    return F.when(text.rlike(r"\p{L}"), shortest(text)).otherwise(nothing)


def identify_documents(documents: DataFrame, trees: dict[str, ContextTree], text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits`` to every row; columns of those names are replaced."""
    found = documents.withColumn("_language", identify(F.col(text), trees))
    return found.withColumns({name: F.col("_language")[name] for name in ("lang_pred", "score", "bits")}).drop("_language")


def keep_identified(documents: DataFrame) -> DataFrame:
    """The documents in a language that the labelled ones teach, with their own columns.

    A text without a letter goes, a null or empty one too. So does a text that no tree codes in fewer bits than
    its bytes have: it is in none of the languages, or in no language at all. Without labelled documents
    nothing is learned, and every text with a letter stays. Repeated rows are judged alike.
    """
    trees = train(documents)
    if not trees:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    judged = documents.select(F.struct("*").alias("row"), identify(F.col("text"), trees).alias("found"))
    known = (F.col("found.lang_pred") != UNDETERMINED) & (F.col("found.bits") < 8 * F.octet_length("row.text"))
    return judged.where(known).select("row.*")


def held_out_predictions(documents: DataFrame) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    Documents whose checksum leaves 2 when divided by 4 are held out of training.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    trees = train(documents.where(~held_out))
    return identify_documents(documents.select("doc_id", "text"), trees).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits")
