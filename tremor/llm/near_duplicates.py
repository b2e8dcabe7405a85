"""Near-duplicate documents by an exact n-gram Jaccard join.

Two documents link if their sets of five-word shingles have a Jaccard similarity of 0.8 or more. Such sets
must share a shingle among the first fifth or so of each, in whatever order all shingles are put. Three
orders are used: by document frequency, rarest first, by hash upwards and by hash downwards. A pair is
compared in full only if it passes all three.

Steps:

1. Documents with equal sets form one class and are compared once.
2. Shingles are counted over the corpus. A class whose rarest shingles are its own alone has no partner;
   that settles most classes before any pair is made.
3. The other classes are listed under their rarest shared shingles. Each list is first compared with its
   smallest member. After that, only pairs in the same list that are not yet connected are compared, so a
   large group of copies costs about as many comparisons as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremor.llm.components import connected_components
from tremor.llm.runs import PACKED, Runs, group_count, pack, small_side, times_seen, unpack
from tremor.llm.words import WHITE_SPACE, blocks, mixed, tokenize, window_hashes
from tremor.session import shared_dir

SHINGLE = 5


def _shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, with the sets' sizes and a hash of each set.

    A text of one to four words has one shingle, all its words.
    """
    tokens = tokenize(texts, WHITE_SPACE, lower=True)
    counts = np.diff(tokens.first)
    hashes = np.zeros(len(tokens.hashes), np.uint64)
    full = window_hashes(tokens.hashes, SHINGLE)
    hashes[:len(full)] = full
    text_of = np.repeat(np.arange(len(counts)), counts)
    valid = tokens.first[text_of + 1] - np.arange(len(hashes)) >= SHINGLE
    for k in np.flatnonzero((counts > 0) & (counts < SHINGLE)).tolist():
        start, end = tokens.first[k], tokens.first[k + 1]
        hashes[start] = window_hashes(tokens.hashes[start:end], int(end - start))[0]
        valid[start] = True
    hashes, text_of = hashes[valid], text_of[valid]
    edges = np.searchsorted(text_of, np.arange(len(counts) + 1)).tolist()
    for start, end in zip(edges, edges[1:]):
        hashes[start:end].sort()
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (text_of[1:] != text_of[:-1]))[:len(hashes)]
    hashes, text_of = hashes[new], text_of[new]
    sizes = np.bincount(text_of, minlength=len(counts))
    keys = np.zeros(len(counts), np.uint64)
    some = sizes > 0
    if some.any():
        keys[some] = mixed(np.add.reduceat(mixed(hashes), (np.cumsum(sizes) - sizes)[some]) + sizes[some].astype(np.uint64))
    return hashes, sizes, keys.view(np.int64)


def _set_keys(text: Column) -> Column:
    @F.arrow_udf("n_shingles long, key long")
    def keys(texts: pa.Array) -> pa.Array:
        parts = [_shingle_sets(block)[1:] for _, block in blocks(texts)]
        sizes, found = (np.concatenate([np.zeros(0, np.int64), *part]) for part in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 2
        return pa.StructArray.from_arrays([pa.array(sizes), pa.array(found)], ["n_shingles", "key"])

    return keys(text)


def _set_values(text: Column) -> Column:
    @F.arrow_udf("array<long>")
    def values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, block in (found for texts in batches for found in blocks(texts)):
            hashes, sizes, _ = _shingle_sets(block)
            yield pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(hashes.view(np.int64)))

    return values(text)


def _shared_shingles(documents: DataFrame, text: str) -> DataFrame:
    """For each set, by ``key``, how many of its shingles another set has too; sets without any are left out."""
    groups = group_count(documents, text)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in blocks(batch.column("text")):
                hashes, sizes, keys = _shingle_sets(block)
                first = np.zeros(len(keys), bool)
                first[np.unique(keys, return_index=True)[1]] = True
                set_of = np.repeat(np.arange(len(keys)), sizes)
                kept = first[set_of]
                hashes, set_of = hashes[kept], set_of[kept]
                group = ((hashes >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
                starts = np.flatnonzero(np.append(True, (set_of[1:] != set_of[:-1]) | (group[1:] != group[:-1]))[:len(hashes)])
                yield pack(Runs(hashes, np.diff(np.append(starts, len(hashes))), keys[set_of[starts]], np.zeros(len(starts)),
                                np.ones(len(starts))), group[starts])

    def count(group: pa.Table) -> pa.Table:
        runs = unpack(group)
        keys, first = np.unique(runs.keys, return_index=True)  # the same set from several blocks counts once
        kept = np.zeros(len(runs.keys), bool)
        kept[first] = True
        runs = Runs(runs.hashes[np.repeat(kept, runs.sizes)], *(column[kept] for column in runs[1:]))
        shared = np.add.reduceat(times_seen(runs) > 1, np.cumsum(runs.sizes) - runs.sizes, dtype=np.int64)
        keys, shared = runs.keys[shared > 0], shared[shared > 0]
        part = (mixed(keys.view(np.uint64)) % np.uint64(groups)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        parts, cuts = np.unique(part[order], return_index=True)
        packed = [[x.tobytes() for x in np.split(column[order].astype("<i8"), cuts[1:])][:len(parts)] for column in (keys, shared)]
        return pa.table({"part": pa.array(parts, pa.int32()), "keys": pa.array(packed[0], pa.binary()), "shared": pa.array(packed[1], pa.binary())})

    def add(part: pa.Table) -> pa.Table:
        keys, shared = (np.concatenate([np.frombuffer(x.as_buffer(), "<i8") for x in part.column(name)]) for name in ("keys", "shared"))
        keys, which = np.unique(keys, return_inverse=True)
        return pa.table({"key": keys, "shared": np.bincount(which, shared).astype(np.int64)})

    sent = documents.select(F.col(text).alias("text")).mapInArrow(send, PACKED)
    counted = sent.groupBy("group").applyInArrow(count, "part int, keys binary, shared binary")
    return counted.groupBy("part").applyInArrow(add, "key long, shared long")


def _least_common(size: Column) -> Column:
    """Shingles that a set must share with any set it links to: four fifths of its own, rounded up."""
    return F.floor((4 * size + 4) / 5)


def _may_link(a: str, b: str) -> Column:
    """Whether two sets can link, given their sizes and the places of their first common shingle.

    All other common shingles stand behind those places, so there are not more than that leaves room for.
    """
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    room = 1 + F.least(n_a - F.col(f"{a}.place"), n_b - F.col(f"{b}.place"))
    return (5 * n_a >= 4 * n_b) & (5 * n_b >= 4 * n_a) & (9 * room >= 4 * (n_a + n_b))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of sets that are similar enough."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("n").alias(f"n_{name}"), F.col("hashes").alias(f"hashes_{name}"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    head = lambda name: F.slice(f"hashes_{name}", F.lit(1), (F.col(f"n_{name}") - _least_common(F.col(f"n_{name}")) + 1).cast("int"))
    tail = lambda name: F.slice(f"hashes_{name}", _least_common(F.col(f"n_{name}")).cast("int"), F.col(f"n_{name}").cast("int"))
    common = F.size(F.array_intersect("hashes_a", "hashes_b"))
    return (joined.where(F.arrays_overlap(head("a"), head("b"))).where(F.arrays_overlap(tail("a"), tail("b")))
            .where(100 * common >= 80 * (F.col("n_a") + F.col("n_b") - common)).select("a", "b"))


def _components(sets: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all sets with links; ``sets`` has ``id``, ``n`` and sorted ``hashes``."""
    shingles = sets.select("id", "n", F.explode("hashes").alias("shingle"))
    frequent = shingles.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    own = Window.partitionBy("id")
    listed = (shingles.join(frequent, "shingle").withColumn("place", F.row_number().over(own.orderBy("sets", "shingle")))
              .withColumn("place", F.col("place") + F.col("n") - F.count("*").over(own))
              .where(F.col("place") <= F.col("n") - _least_common(F.col("n")) + 1)
              .select("shingle", F.struct("id", "n", "place").alias("one")).checkpoint())

    centres = listed.groupBy("shingle").agg(F.min("one").alias("centre"))
    near_centre = (listed.join(centres, "shingle").where("centre.id != one.id").where(_may_link("centre", "one"))
                   .select(F.col("centre.id").alias("a"), F.col("one.id").alias("b")).distinct())
    first = connected_components(_linked(near_centre, sets).checkpoint())

    named = listed.join(first, F.col("one.id") == F.col("node"), "left").select(
        "shingle", "one", F.coalesce("component", "one.id").alias("component"))
    sizes = named.groupBy("shingle", "component").agg(F.count("*").alias("members"))
    divided = (sizes.groupBy("shingle").agg(F.max_by("component", F.struct("members", "component")).alias("main"), F.count("*").alias("parts"))
               .where("parts > 1").drop("parts"))
    open_lists = named.join(divided, "shingle").checkpoint()
    others = open_lists.where("component != main").select("shingle", F.col("one").alias("other"), F.col("component").alias("other_component"))
    left = (others.join(open_lists, "shingle").where("component != other_component AND (component = main OR one.id < other.id)")
            .where(_may_link("other", "one")).select(F.least("other.id", "one.id").alias("a"), F.greatest("other.id", "one.id").alias("b"))
            .distinct().join(near_centre, ["a", "b"], "left_anti"))
    more = _linked(left, sets)
    name = lambda side: first.select(F.col("node").alias(side), F.col("component").alias(f"component_{side}"))
    between = more.join(name("a"), "a", "left").join(name("b"), "b", "left").select(
        F.coalesce("component_a", "a").alias("a"), F.coalesce("component_b", "b").alias("b")).checkpoint()
    second = connected_components(between).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    return (first.join(second, "component", "left").select("node", F.coalesce("whole", "component").alias("component"))
            .union(second.select(F.col("component").alias("node"), F.col("whole").alias("component"))).distinct())


def near_duplicates(documents: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links lead to.

    A null text, or one without words, has no shingles and links with nothing.
    """
    shared_dir(documents.sparkSession)
    keyed = (documents.select("doc_id", _set_keys(F.col(text)).alias("set")).select("doc_id", "set.*")).checkpoint()
    classes = keyed.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"))
    candidates = (_shared_shingles(documents, text).join(classes, "key").where(F.col("shared") >= _least_common(F.col("n")))
                  .select("id", "n").checkpoint())
    values = (documents.select(F.col("doc_id").alias("id"), F.col(text).alias("text"))
              .join(small_side(candidates, candidates.count() * 16), "id")
              .select("id", "n", F.array_sort(_set_values(F.col("text"))).alias("hashes")).checkpoint())
    sets = values.where(F.size("hashes") == F.col("n")).dropDuplicates(["id"])
    components = _components(sets)
    grouped = classes.join(components, F.col("id") == F.col("node"), "left").select("key", F.coalesce("component", "id").alias("component_id"))
    return keyed.join(grouped, "key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents without near duplicates; of each group, the one with the smallest ``doc_id`` stays.

    If a ``doc_id`` is null or stands in several rows, every row counts as a document of its own, and the
    first row of each group stays. Texts without words, null or empty ones, link with nothing and all stay.
    """
    unclear = documents.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1 OR doc_id IS NULL")
    if unclear.isEmpty():
        kept = near_duplicates(documents.select("doc_id", text), text).where("doc_id = component_id").select("doc_id")
        return documents.join(kept, "doc_id", "left_semi").select(documents.columns)
    shared_dir(documents.sparkSession)
    rows = documents.select(F.monotonically_increasing_id().alias("doc_id"), F.struct("*").alias("row")).checkpoint()
    kept = near_duplicates(rows.select("doc_id", F.col("row")[text].alias(text)), text).where("doc_id = component_id").select("doc_id")
    return rows.join(kept, "doc_id", "left_semi").select("row.*")
