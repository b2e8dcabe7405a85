"""Token counts of the parts of a text: sections, fields, lines or any other spans of characters.

A document is encoded once, as a whole, so the counts add up to what a model will see. Every token knows
the character in which its first byte lies and the one in which its last byte lies. An interval join of
those spans with the sections, both in text order, gives each token to one section.

Tokens that cross a boundary follow the rule named by ``crossing``:

* ``first``: to the section that holds the token's first character;
* ``last``: to the section that holds its last character.

A token whose deciding character lies in no section counts for none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.llm.byte_pairs import BLOCK_BYTES, SPLIT_PATTERN, PairTable, TextEncoder
from tremor.llm.words import blocks, text_bytes

SPANS = "array<struct<start: int, end: int>>"
LINES = "array<struct<start: int, end: int, tokens: long>>"
Crossing = Literal["first", "last"]


class TokenPlaces:
    """Encodes texts and tells in which character of its text each token counts."""

    def __init__(self, ranks: dict[bytes, int], crossing: Crossing):
        self.table = PairTable(ranks)
        self.crossing = crossing
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int32)
        for token, rank in ranks.items():
            self.sizes[rank] = len(token)

    @cached_property
    def encoder(self) -> TextEncoder:
        """Made in the task that uses it, and freed with it."""
        return TextEncoder(self.table, SPLIT_PATTERN)

    def __call__(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per text: its bytes, the character each byte belongs to, and the character each token counts in."""
        data, offsets = text_bytes(texts)
        for k, packed in enumerate(self.encoder(texts)):
            own = data[offsets[k]:offsets[k + 1]]
            character = np.cumsum((own & 0xC0) != 0x80, dtype=np.int32) - 1
            sizes = self.sizes[np.frombuffer(packed, "<u4")]
            ends = np.cumsum(sizes)
            yield own, character, character[ends - sizes if self.crossing == "first" else ends - 1]


def tokens_between(places: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How many of the sorted ``places`` lie in each half-open span."""
    return np.searchsorted(places, end) - np.searchsorted(places, start)


def count_tokens(text: Column, spans: Column, ranks: dict[bytes, int], crossing: Crossing = "first") -> Column:
    """Tokens of each span of a text, as an array in the order of ``spans``; null for null spans.

    Spans are half-open, in characters, sorted and free of overlap.
    """
    places_of = TokenPlaces(ranks, crossing)

    @F.arrow_udf("array<long>")
    def counts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            rows = []
            for row, block in blocks(texts, BLOCK_BYTES):
                for k, (_, _, places) in enumerate(places_of(block), row):
                    edges = spans[k].values
                    rows.append(None if edges is None else tokens_between(
                        places, *(edges.field(name).to_numpy() for name in ("start", "end"))))
            yield pa.array(rows, pa.list_(pa.int64()))

    return counts(text, spans)


def count_line_tokens(text: Column, ranks: dict[bytes, int], crossing: Crossing = "first") -> Column:
    """Character span and tokens of each line of a text; a line includes its line feed.

    Null or empty text has no lines. Lines are found in the pass that encodes the text, so the text
    goes to one Python worker only.
    """
    places_of = TokenPlaces(ranks, crossing)

    def lines(block: pa.Array) -> pa.Array:
        parts = [np.zeros((3, 0), np.int64)]
        for data, character, places in places_of(block):
            end = np.unique(np.append(character[data == ord("\n")], character[-1:])) + 1
            start = np.append(0, end)[:-1]
            parts.append(np.stack([start, end, tokens_between(places, start, end)]))
        start, end, tokens = np.concatenate(parts, axis=1)
        fields = [pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(tokens)]
        offsets = np.cumsum([part.shape[1] for part in parts], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["start", "end", "tokens"]))

    @F.arrow_udf(LINES)
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [lines(block) for _, block in blocks(texts, BLOCK_BYTES)]
            yield pa.concat_arrays(found or [lines(texts)])

    return counted(text)


def tokens_by_line(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Tokens of every line of every document: where training text spends its budget.

    One row per line with its number from 0 and its character span; a document without text has one row
    with null in those columns and no tokens. A token that holds both a line's end and the next line's
    start counts for the first of them.
    """
    counted = documents.select("doc_id", count_line_tokens(F.col("text"), ranks).alias("lines"))
    return counted.select("doc_id", F.posexplode_outer("lines").alias("line", "found")).select(
        "doc_id", "line", F.col("found.start").alias("start_char"), F.col("found.end").alias("end_char"),
        F.coalesce("found.tokens", F.lit(0)).alias("n_tokens"))
