"""Byte-level BPE encoding and decoding of whole texts by corpus-level merge replay.

A batch of documents is cut into words by the split pattern, and each distinct word is encoded once.
All distinct words of the batch lie in one array of symbols; an inverted index leads from the rank of
a mergeable pair to the positions where that pair stands. Merges are applied in rank order, each to
all its positions at once, and only the pairs next to a merged one are looked up again. The result is
what merging every word by itself gives.

Token ids are packed as little-endian unsigned 32-bit integers in one binary value per text, a quarter
of the size of an array column. A null text is encoded as an empty one.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.llm.words import blocks

#: Split pattern of the rank files: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct parts of texts that a task remembers between batches, and the bytes of them and their ids; beyond that it starts afresh.
REMEMBERED_PARTS, REMEMBERED_BYTES = 300_000, 32 << 20

#: Text whose distinct words are merged together.
BLOCK_BYTES = 4 << 20

_NO_PAIR = np.int32(2**31 - 1)
#: Marks a part that is encoded as it is; a part without the mark has lost the space before it.
_WHOLE = " "


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairTable:
    """Rank of the token that two neighbouring tokens merge into."""

    def __init__(self, ranks: dict[bytes, int]):
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = sorted((ranks[token[:k]] << 32 | ranks[token[k:]], rank)
                       for token, rank in ranks.items() for k in range(1, len(token))
                       if token[:k] in ranks and token[k:] in ranks)
        self.keys = np.array([key for key, _ in pairs] + [2**63 - 1], np.int64)
        self.ranks = np.array([rank for _, rank in pairs] + [_NO_PAIR], np.int32)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], _NO_PAIR)


def replay_merges(words: list[bytes], table: PairTable, one_at_a_time: bool = False) -> list[bytes]:
    """Packed token ids of each word; no word may be empty.

    If a merge opens a pair of lower rank in a word where the same merge applied more than once, the
    order inside that word matters: such words are replayed again, one merge at a time.
    """
    if not words:
        return []
    data = np.frombuffer(b"".join(words), np.uint8)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    n = len(data)
    word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
    last = np.cumsum(sizes) - 1
    ids = np.append(table.byte_ids[data], np.int32(0x7FFFFFFF))
    after = np.arange(1, n + 2, dtype=np.int32)
    before = np.arange(-1, n, dtype=np.int32)
    after[last] = n
    before[last - sizes + 1] = n
    alive = np.ones(n, bool)
    pair = np.append(table.lookup(ids[:n], ids[after[:n]]), _NO_PAIR)
    places: dict[int, list[np.ndarray]] = {}
    ranks: list[int] = []
    again: set[int] = set()

    def index(positions: np.ndarray) -> None:
        found = pair[positions]
        positions = positions[found != _NO_PAIR]
        if not len(positions):
            return
        found = pair[positions]
        order = np.argsort(found, kind="stable")
        found, positions = found[order], positions[order]
        cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
        for rank, part in zip(found[np.append(0, cuts)].tolist(), np.split(positions, cuts)):
            if rank not in places:
                places[rank] = []
                heapq.heappush(ranks, rank)
            places[rank].append(part)

    index(np.arange(n, dtype=np.int32))
    while ranks:
        rank = heapq.heappop(ranks)
        parts = places.pop(rank)
        at = np.sort(np.concatenate(parts)) if len(parts) > 1 else parts[0]
        at = at[(pair[at] == rank) & np.append(at[1:] != at[:-1], True)]
        if one_at_a_time and len(at):
            first = np.append(True, word[at[1:]] != word[at[:-1]])
            rest, at = at[~first], at[first]
            index(rest)
        touching = after[at[:-1]] == at[1:]
        if touching.any():  # as in "aaa": of each chain, every other pair from the left
            place = np.arange(len(at))
            start = np.maximum.accumulate(np.where(np.append(True, ~touching), place, 0))
            at = at[(place - start) % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        chained = np.flatnonzero(after[gone[:-1]] == at[1:])
        if len(chained):  # the first merge may open a lower pair with a symbol that the second one takes
            opened = table.lookup(np.full(len(chained), rank), ids[at[chained + 1]]) < rank
            again.update(word[at[chained[opened]]].tolist())
        ids[at] = rank
        alive[gone] = False
        pair[gone] = _NO_PAIR
        after[at] = after[gone]
        before[after[at]] = at
        left = before[at]
        touched = np.concatenate([at, left[left != n]])
        pair[touched] = table.lookup(ids[touched], ids[after[touched]])
        lower = touched[pair[touched] < rank]
        if len(lower) and not one_at_a_time:
            several, count = np.unique(word[at], return_counts=True)
            again.update(np.intersect1d(several[count > 1], word[lower]).tolist())
        index(touched)

    ends = np.cumsum(np.bincount(word[alive], minlength=len(words))) * 4
    packed = ids[:n][alive].astype("<u4").tobytes()
    encoded = [packed[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]
    if again:
        order = sorted(again)
        for k, ids_again in zip(order, replay_merges([words[k] for k in order], table, True)):
            encoded[k] = ids_again
    return encoded


class TextEncoder:
    """Packs the token ids of texts and remembers the words it has met.

    A word never runs across a space, unless that space stands between white space. So a text without
    such spaces is cut at its spaces first, and the split pattern only sees each distinct part once.
    """

    def __init__(self, table: PairTable, pattern: str):
        self.table = table
        self.words = regex.compile(pattern).findall
        self.inner_space = regex.compile(r"\s (?!\S)").search
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def __call__(self, texts: pa.Array) -> list[bytes]:
        distinct: dict[str, str] = {}  # rows share one string for each distinct part
        rows = []
        for text in texts:
            parts = self._parts(text.as_py() or "")
            rows.append(list(map(distinct.setdefault, parts, parts)))
        new = [part for part in distinct if part not in self.known]
        if len(self.known) + len(new) > REMEMBERED_PARTS or self.known_bytes > REMEMBERED_BYTES:
            self.known.clear()
            self.known_bytes = 0
            new = list(distinct)
        self._learn(new)
        return [b"".join(map(self.known.__getitem__, row)) for row in rows]

    def _parts(self, text: str) -> list[str]:
        """Parts that are encoded one by one; all but the first lack the space before them."""
        if self.inner_space(text):
            return [_WHOLE + word for word in self.words(text)]
        head, *rest = text.split(" ")
        return [_WHOLE + head, *rest] if head else rest

    def _learn(self, parts: list[str]) -> None:
        words = [self.words(part[1:] if part[:1] == _WHOLE else " " + part) for part in parts]
        distinct = list(set().union(*words))
        ids = dict(zip(distinct, replay_merges([word.encode() for word in distinct], self.table)))
        for part, row in zip(parts, words):
            self.known[part] = found = b"".join(map(ids.__getitem__, row))
            self.known_bytes += len(part) + len(found)


def encode(text: Column, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Column:
    """Packed token ids of a text column, without special tokens."""
    table = PairTable(ranks)

    @F.arrow_udf("binary")
    def packed_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TextEncoder(table, pattern)
        for _, block in (found for texts in batches for found in blocks(texts, BLOCK_BYTES)):
            yield pa.array(encoder(block), pa.binary())

    return packed_ids(text)


def token_bytes(ranks: dict[bytes, int]) -> Callable[[bytes], bytes]:
    """A function that gives the bytes that packed token ids stand for."""
    tokens = {rank: token for token, rank in ranks.items()}
    return lambda packed: b"".join(map(tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def decode(packed: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that packed token ids stand for; null for null."""

    @F.arrow_udf("binary")
    def text_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = token_bytes(ranks)
        for ids in batches:
            yield pa.array([decoder(x.as_py()) if x.is_valid else None for x in ids], pa.binary())

    return text_bytes(packed)


def encode_and_decode(text: Column, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Column:
    """Struct of ``token_ids`` and ``decoded``, the bytes that come back from them, in one pass."""
    table = PairTable(ranks)

    @F.arrow_udf("token_ids binary, decoded binary")
    def both_ways(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = TextEncoder(table, pattern), token_bytes(ranks)
        for _, block in (found for texts in batches for found in blocks(texts, BLOCK_BYTES)):
            packed = encoder(block)
            yield pa.StructArray.from_arrays([pa.array(packed, pa.binary()), pa.array(map(decoder, packed), pa.binary())], ["token_ids", "decoded"])

    return both_ways(text)


def encode_documents(documents: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Add ``token_ids`` (packed) and ``n_tokens`` to every row; columns of those names are replaced."""
    return (documents.withColumn("token_ids", encode(F.col(text), ranks))
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")))


def round_trip(documents: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Encode every document, decode it again, and give digests of both.

    ``ids_sha256`` digests the packed ids, ``decoded_sha256`` the decoded bytes.
    """
    return documents.select("doc_id", encode_and_decode(F.col(text), ranks).alias("both")).select(
        "doc_id", (F.octet_length("both.token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("both.token_ids", 256).alias("ids_sha256"), F.sha2("both.decoded", 256).alias("decoded_sha256"))


def encode_checked(documents: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Documents with ``token_ids`` and ``n_tokens`` in place of the text.

    Fails if a text does not come back from its ids byte for byte.
    """
    both = documents.withColumn("_both", encode_and_decode(F.col(text), ranks))
    same = F.col("_both.decoded") == F.coalesce(F.col(text), F.lit("")).cast("binary")
    ids = F.when(same, F.col("_both.token_ids")).otherwise(F.raise_error(F.lit("token ids do not give back the text")))
    return both.withColumn("token_ids", ids).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")).drop(text, "_both")
