"""Which tokens of two tokenizers cover the same bytes, for whole texts.

Both token sequences of a text end at byte offsets. Offsets where tokens of both end cut the text into
groups, most of them one token against one. The walk over both lists of ends keeps to the current shift
between their indices and probes ahead in doubling steps as long as the ends stay equal, so it jumps over
one-to-one stretches. An irregular group is resolved token by token, which gives the next shift.

A text is cut at every single space between two other characters, as neither tokenizer has a token that
runs across one. Each distinct part of a block of texts is encoded and aligned once.

How often two tokens are linked is counted over the corpus. Each block of texts then looks up the counts of
its own distinct pairs, so neither the driver nor a task holds the counts of all pairs.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.llm.words import blocks
from tremor.session import shared_dir

#: Text whose distinct parts are encoded and aligned together.
BLOCK_BYTES = 4 << 20
#: Parts that are encoded in one call; the byte-level tokenizer needs about 200 bytes a token until it returns.
CALL_PARTS = 4000

_CUT = re.compile(r"(?<=\S) (?=\S)").split
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_BITS = np.uint64(32)


class Aligned(NamedTuple):
    """Token indices of both sides: at ends that both share, and of links inside irregular groups."""

    shared_a: np.ndarray
    shared_b: np.ndarray
    odd_a: np.ndarray
    odd_b: np.ndarray


def align(a: list[int], b: list[int]) -> Aligned:
    """Align two ascending lists of token ends with the same last entry."""
    stretches, odd_a, odd_b = [], [], []
    i = j = 0
    while i < len(a):
        start, step = i, 1
        while a[i:i + step] == b[j:j + step] and i < len(a):
            i, j, step = i + step, j + step, 2 * step
        i, j = min(i, len(a)), j - max(0, i - len(a))
        while step > 1 and i < len(a):  # the last probe failed: close in on the first end that differs
            step //= 2
            if a[i:i + step] == b[j:j + step]:
                i, j = i + step, j + step
        stretches.append((start, start + j - i, i - start))
        if i >= len(a):
            break
        while a[i] != b[j]:
            odd_a.append(i)
            odd_b.append(j)
            if a[i] < b[j]:
                i += 1
            else:
                j += 1
    first_a, first_b, size = np.array(stretches, np.int64).reshape(-1, 3).T
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return Aligned(np.repeat(first_a, size) + within, np.repeat(first_b, size) + within,
                   np.array(odd_a, np.int64), np.array(odd_b, np.int64))


class ByteLevel:
    """A byte-level BPE tokenizer from its JSON text; each part is encoded behind a space."""

    def __init__(self, text: str):
        self.model = tokenizers.Tokenizer.from_str(text)
        self.model.encode_special_tokens = True
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]  # bytes that stand for themselves
        other = (byte for byte in range(256) if byte not in set(plain))
        byte_of = {chr(code): code for code in plain} | {chr(256 + k): byte for k, byte in enumerate(other)}
        vocabulary = self.model.get_vocab()
        self.tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.tokens[number] = bytes(map(byte_of.get, token)) if byte_of.keys() >= set(token) else token.encode()

    def encode(self, parts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.model.encode_batch_fast([" " + part for part in parts], add_special_tokens=False)]


class Pieces:
    """A sentence-piece tokenizer from its model file's bytes; it puts a space before each part itself."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        piece = self.model.id_to_piece
        self.tokens = [bytes([int(piece(k)[3:5], 16)]) if self.model.is_byte(k) else piece(k).replace("▁", " ").encode()
                       for k in range(self.model.get_piece_size())]

    def encode(self, parts: list[str]) -> list[list[int]]:
        return self.model.encode(parts, num_threads=1)


def _encoded(tokenizer: ByteLevel | Pieces, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids of all parts in one array, the number of tokens of each, and whether they give its bytes back."""
    ids, sizes, whole = [], [], []
    for at in range(0, len(parts), CALL_PARTS):
        chosen = parts[at:at + CALL_PARTS]
        found = tokenizer.encode(chosen)
        whole.extend(b"".join(map(tokenizer.tokens.__getitem__, row)) == b" " + part.encode() for row, part in zip(found, chosen))
        sizes.extend(map(len, found))
        ids.append(np.fromiter((number for row in found for number in row), np.int64))
    return np.concatenate([np.zeros(0, np.int64), *ids]), np.array(sizes, np.int64), np.array(whole, bool)


class Parts(NamedTuple):
    """Distinct parts of a block: counts in the order n_a, n_b, n_groups, n_links, their groups as text, and links."""

    whole: np.ndarray
    counts: np.ndarray
    groups: list[str]
    links: np.ndarray


class Aligner:
    def __init__(self, byte_level: str, pieces: bytes):
        self.a, self.b = ByteLevel(byte_level), Pieces(pieces)
        self.lengths = [np.array(list(map(len, side.tokens)), np.int64) for side in (self.a, self.b)]
        # Decimal ids with the sign behind them: inside and at the end of a group, for both sides.
        self.signs = [f"{k}{sign}" for side, end in ((self.a, "|"), (self.b, ";")) for k in range(len(side.tokens)) for sign in (",", end)]

    def __call__(self, parts: list[str]) -> Parts:
        (ids_a, n_a, whole_a), (ids_b, n_b, whole_b) = (_encoded(side, parts) for side in (self.a, self.b))
        whole = whole_a & whole_b
        ids_a, ids_b = ids_a[np.repeat(whole, n_a)], ids_b[np.repeat(whole, n_b)]
        n_a, n_b = n_a * whole, n_b * whole
        shared_a, shared_b, odd_a, odd_b = align(*(np.cumsum(length[ids]).tolist() for length, ids in zip(self.lengths, (ids_a, ids_b))))
        part_of = np.repeat(np.arange(len(parts)), n_a)
        n_groups = np.bincount(part_of[shared_a], minlength=len(parts))
        links = np.concatenate([shared_a, odd_a]), np.concatenate([shared_b, odd_b])
        order = np.argsort(part_of[links[0]], kind="stable")
        links = (ids_a[links[0]].astype(np.uint64) << _BITS | ids_b[links[1]].astype(np.uint64))[order]
        return Parts(whole, np.stack([n_a, n_b, n_groups, n_a + n_b - n_groups]), self._texts(ids_a, ids_b, shared_a, shared_b, n_a + n_b), links)

    def _texts(self, ids_a: np.ndarray, ids_b: np.ndarray, shared_a: np.ndarray, shared_b: np.ndarray, sizes: np.ndarray) -> list[str]:
        """Groups of every part, such as ``5,7|9;``: ids of both sides, in order."""
        codes = np.zeros(len(ids_a) + len(ids_b), np.int64)
        last_a, last_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
        last_a[shared_a] = last_b[shared_b] = 1
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        codes[np.arange(len(ids_a)) + np.append(0, shared_b + 1)[group_a]] = 2 * ids_a + last_a
        codes[np.arange(len(ids_b)) + (shared_a + 1)[group_b]] = 2 * (ids_b + len(self.a.tokens)) + last_b
        written = list(map(self.signs.__getitem__, codes.tolist()))
        ends = np.cumsum(sizes).tolist()
        return ["".join(written[start:end]) for start, end in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def _worker_aligner(byte_level: str, pieces: bytes) -> Aligner:
    """Both models of a Python worker, which serves many tasks; they don't grow with the texts."""
    return Aligner(byte_level, pieces)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches of the given sizes, which may be 0."""
    return np.diff(np.append(0, np.cumsum(values))[np.append(0, np.cumsum(sizes))])


def _aligned_blocks(documents: DataFrame, byte_level: str, pieces: bytes, text: str) -> DataFrame:
    """One row per block of texts: what is known of each document, its parts, and the links of each distinct part."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _worker_aligner(byte_level, pieces)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for row, block in blocks(batch.column("text"), BLOCK_BYTES):
                known: dict[str, int] = {}
                rows = [[known.setdefault(part, len(known)) for part in _CUT(value)] if value else [] for value in block.to_pylist()]
                parts = aligner(list(known))
                rows = [found if all(map(parts.whole.__getitem__, found)) else [] for found in rows]
                sizes = np.fromiter(map(len, rows), np.int64, len(rows))
                part = np.fromiter((k for found in rows for k in found), np.int64, sizes.sum())
                digests = [hashlib.sha256("".join(map(parts.groups.__getitem__, found))[:-1].encode()).hexdigest() if found else "" for found in rows]
                about = pa.StructArray.from_arrays(
                    [batch.column("doc_id").slice(row, len(block)), *(pa.array(_sums(count[part], sizes)) for count in parts.counts), pa.array(digests)],
                    ["doc_id", *_COUNTS, "groups_sha256"])
                packed = [sizes.astype("<i4"), part.astype("<i4"), parts.counts[3].astype("<i4"), parts.links]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(about)], pa.int32()), about),
                     *(pa.array([zstandard.compress(column.tobytes(), 1)], pa.binary()) for column in packed)],
                    ["block", "about", "sizes", "parts", "part_sizes", "links"])
                number += 1

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    about = f"array<struct<doc_id:{doc_id},{','.join(f'{name}:long' for name in _COUNTS)},groups_sha256:string>>"
    return documents.select("doc_id", F.col(text).alias("text")).mapInArrow(
        encode, f"block long, about {about}, sizes binary, parts binary, part_sizes binary, links binary")


def _unpacked(row: pa.RecordBatch, name: str, dtype: str = "<i4") -> np.ndarray:
    return np.frombuffer(zstandard.decompress(row.column(name)[0].as_buffer()), dtype)


def _pairs(aligned: DataFrame) -> DataFrame:
    """Distinct token pairs of every block, and how many links hold each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(k, 1) for k in range(batch.num_rows)):
                sizes, links = _unpacked(row, "part_sizes"), _unpacked(row, "links", "<u8")
                times = np.bincount(_unpacked(row, "parts"), minlength=len(sizes))
                pairs, which = np.unique(links, return_inverse=True)
                n = np.bincount(which, np.repeat(times, sizes), len(pairs)).astype(np.int64)
                used = n > 0
                yield pa.RecordBatch.from_pydict({"block": np.repeat(row.column("block").to_numpy(), used.sum()), "n": n[used],
                                                  "a": (pairs >> _BITS).astype(np.int32)[used], "b": pairs.astype(np.uint32).astype(np.int32)[used]})

    return aligned.select("block", "parts", "part_sizes", "links").mapInArrow(count, "block long, n long, a int, b int")


def align_documents(documents: DataFrame, byte_level: str, pieces: bytes, text: str = "text") -> DataFrame:
    """Align the tokens of every text under two tokenizers, and rate its links by the whole corpus.

    ``byte_level`` is the JSON text of a byte-level BPE tokenizer (side a), ``pieces`` the model file's bytes
    of a sentence-piece one (side b). Side a encodes the text behind a space, as side b does by itself.

    Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of tokens that share
    bytes), ``n_best`` (links to the partner that the b token has most often in the corpus, ties included),
    ``count_sum`` (how often the links' pairs are linked in the corpus) and ``groups_sha256``, a digest of
    the groups written as ``a,a|b;a|b,b``. A null or empty text has no tokens, nor has one that does not come
    back from its tokens byte for byte: all numbers are 0 and the digest is empty. Repeated rows are kept.
    """
    shared_dir(documents.sparkSession)
    aligned = _aligned_blocks(documents, byte_level, pieces, text).checkpoint()
    pairs = _pairs(aligned).checkpoint()
    counts = pairs.groupBy("a", "b").agg(F.sum("n").alias("count"))
    most = counts.groupBy("b").agg(F.max("count").alias("most"))  # one row for each token of side b at most
    rated = counts.join(F.broadcast(most), "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))
    known = (pairs.select("block", "a", "b").join(rated, ["a", "b"])
             .groupBy("block").agg(F.collect_list(F.struct("a", "b", "count", "best")).alias("known")))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(k, 1) for k in range(batch.num_rows)):
                known = row.column("known").flatten()
                a, b, count, best = (known.field(name).to_numpy(zero_copy_only=False) for name in ("a", "b", "count", "best"))
                keys = a.astype(np.uint64) << _BITS | b.astype(np.uint64)
                order = np.argsort(keys)
                links, part_sizes = _unpacked(row, "links", "<u8"), _unpacked(row, "part_sizes")
                at = np.minimum(np.searchsorted(keys[order], links), max(len(keys) - 1, 0))
                parts, sizes = _unpacked(row, "parts"), _unpacked(row, "sizes")
                # A link of no kept text has no count here, and no text asks for it.
                n_best, count_sum = (_sums(_sums(value[order][at], part_sizes)[parts], sizes) if len(keys) else np.zeros(len(sizes), np.int64)
                                     for value in (best.astype(np.int64), count))
                about = row.column("about").flatten()
                found = {name: about.field(name) for name in ("doc_id", *_COUNTS)}
                yield pa.RecordBatch.from_pydict(found | {"n_best": n_best, "count_sum": count_sum, "groups_sha256": about.field("groups_sha256")})

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return aligned.join(known, "block", "left").mapInArrow(
        rate, f"doc_id {doc_id}, {', '.join(f'{name} long' for name in [*_COUNTS, 'n_best', 'count_sum'])}, groups_sha256 string")
