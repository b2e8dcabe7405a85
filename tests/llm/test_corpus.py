"""Corpus operators against brute-force versions, on small texts made up for these tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import GroupedData, Window
from pyspark.sql import functions as F

from tremor.llm import (byte_pairs, decontamination, fingerprints, jobs, language, near_duplicates, repeats, sections,
                        shards, toxicity, urls)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, n_words string, matches string"
SPACE = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})


@pytest.fixture(scope="module")
def ranks():
    return jobs.read_ranks()


@pytest.fixture(scope="module")
def texts():
    """Random prose with copies, near copies, shared passages, and odd rows: null, empty, one word, no letters."""
    draw = random.Random(7)
    words = ["The", "the", "of", "été", "straße", "word", "x", "42", "---", "naïve,", "end."] + [f"w{k}" for k in range(400)]
    prose = lambda n: " ".join(draw.choice(words) for _ in range(n))
    passage, base = prose(60), prose(300).split(" ")
    rows = [prose(draw.randint(1, 200)) for _ in range(40)]
    rows += [f"{prose(30)}\n{passage}  {prose(20)}" for _ in range(6)]
    rows += [" ".join(base[:k * 7] + [f"new{k}"] + base[k * 7 + 1:]) for k in range(12)]
    rows += [rows[0]] * 5 + [None, "", " ", "one", "One", "\n\n  \t", "!!! 123", "a" * 5000, "-" * 999 + " " * 999, prose(20_000), "日本語 текст"]
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(3 * k + 1, text, None if k % 9 == 0 else "en", None, None, "own", None) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def digest(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_token_ids_equal_the_public_encoder(documents, texts, ranks):
    public = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = by_id(byte_pairs.encode_documents(documents, ranks))
    trips = by_id(byte_pairs.round_trip(documents, ranks))
    for k, text in enumerate(texts):
        ids = public.encode_ordinary(text or "")
        assert bytes(found[3 * k + 1].token_ids) == b"".join(x.to_bytes(4, "little") for x in ids)
        assert found[3 * k + 1].n_tokens == len(ids) == trips[3 * k + 1].n_tokens
        assert trips[3 * k + 1].decoded_sha256 == digest(text or "")


def test_merges_that_open_a_lower_rank_are_replayed_in_order():
    ranks = {bytes([b]): b for b in range(256)} | {b"aa": 300, b"aaa": 299, b"ab": 301, b"aab": 298, b"ba": 302}
    public = tiktoken.Encoding("own", pat_str=r"\S+|\s+", mergeable_ranks=ranks, special_tokens={})
    words = ["".join(random.Random(k).choices("ab", k=k % 23 + 1)) for k in range(400)]
    packed = byte_pairs.replay_merges([word.encode() for word in words], byte_pairs.PairTable(ranks))
    assert [list(memoryview(ids).cast("I")) for ids in packed] == [public.encode_ordinary(word) for word in words]


def test_line_counts_add_up_and_follow_the_rule(documents, texts, ranks):
    lines = sections.tokens_by_line(documents, ranks).groupBy("doc_id").agg(F.sum("n_tokens").alias("n"), F.count("line").alias("lines"))
    encoded = by_id(byte_pairs.encode_documents(documents, ranks))
    for row in lines.collect():
        text = texts[row.doc_id // 3] or ""
        assert row.n == encoded[row.doc_id].n_tokens
        assert row.lines == len([line for line in text.splitlines(keepends=True) if line]) or "\t" in text
    spans = documents.sparkSession.createDataFrame([("ab cd", [(0, 3), (3, 5)])], f"text string, spans {sections.SPANS}")
    count = lambda rule: spans.select(sections.count_tokens(F.col("text"), F.col("spans"), ranks, rule)).first()[0]
    assert sum(count("first")) == sum(count("last")) and count("first")[0] > count("last")[0]


def test_benchmark_matches_equal_brute_force(spark, documents, texts, monkeypatch):
    long = next(text for text in texts if text and len(text.split()) > 100)
    items = [(1, " ".join(long.upper().split()[5:40])), (2, "one"), (3, None), (4, "..."), (5, "never seen words here"), (5, "text")]
    own = {}
    for item, text in items:
        words = ALPHANUMERIC.findall((text or "").translate(SMALL))
        for k in range(max(len(words) - 12, min(len(words), 1))):
            own.setdefault(tuple(words[k:k + 13]), set()).add(str(item))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for part_bytes in (1 << 20, 100):
        monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
        found = by_id(decontamination.contamination_report(documents, benchmark))
        for k, text in enumerate(texts):
            words, hit, which = ALPHANUMERIC.findall((text or "").translate(SMALL)), set(), set()
            for size in {len(key) for key in own}:
                for at in range(len(words) - size + 1):
                    if items_here := own.get(tuple(words[at:at + size])):
                        hit.update(range(at, at + size))
                        which |= items_here
            row = found[3 * k + 1]
            assert (row.n_words, row.n_hit, row.n_items, row.items_sha256) == (len(words), len(hit), len(which), digest(",".join(sorted(which))))
    assert decontamination.remove_contaminated(documents, benchmark).columns == documents.columns


def test_near_duplicate_groups_equal_brute_force(documents, texts):
    sets = {}
    for k, text in enumerate(texts):
        words = SPACE.findall((text or "").translate(SMALL))
        sets[3 * k + 1] = {tuple(words[at:at + 5]) for at in range(max(len(words) - 4, min(len(words), 1)))}
    group = {key: key for key in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {key: low if value == high else value for key, value in group.items()}
    found = by_id(near_duplicates.near_duplicates(documents))
    assert {key: (row.n_shingles, row.component_id) for key, row in found.items()} == {key: (len(sets[key]), group[key]) for key in sets}
    assert near_duplicates.keep_one_of_each(documents).count() == len(set(group.values()))


@pytest.mark.parametrize("group_windows", [repeats.GROUP_BYTES, 100])
def test_repeated_passages_equal_brute_force(documents, texts, monkeypatch, group_windows):
    monkeypatch.setattr(repeats, "GROUP_WINDOWS", group_windows, raising=False)
    split = [SPACE.findall(text or "") for text in texts]
    seen = {}
    for words in split:
        for at in range(len(words) - 34):
            seen[tuple(words[at:at + 35])] = seen.get(tuple(words[at:at + 35]), 0) + 1
    found = by_id(repeats.repeats_report(documents))
    for k, words in enumerate(split):
        gone = {x for at in range(len(words) - 34) if seen[tuple(words[at:at + 35])] > 1 for x in range(at, at + 35)}
        kept = " ".join(word for at, word in enumerate(words) if at not in gone)
        assert (found[3 * k + 1].n_words, found[3 * k + 1].n_removed, found[3 * k + 1].kept_sha256) == (len(words), len(gone), digest(kept))
    assert repeats.remove_repeats(documents).columns == documents.columns


def test_a_passage_in_many_texts_does_not_crowd_one_group(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_BYTES", 4000)
    monkeypatch.setattr(repeats, "GROUP_WINDOWS", 2000, raising=False)
    grouped = []

    def watched(frame, find, schema, apply=GroupedData.applyInArrow):
        def measured(group):
            if sum(len(x.as_py()) for x in group.column("hashes")) > 8 * 2000:
                raise ValueError("a group counts too many windows")
            return find(group)
        grouped.append(schema)
        return apply(frame, measured, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", watched)
    passage = " ".join(f"p{k}" for k in range(40))
    rows = [(k, " ".join([f"a{k}x{n}" for n in range(30)] + [passage] + [f"b{k}x{n}" for n in range(30)])) for k in range(300)]
    found = repeats.repeats_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert grouped and len(found) == 300 and all((row.n_words, row.n_removed) == (100, 40) for row in found)


def test_shards_are_even_gapless_and_keep_equal_texts_together(documents, texts):
    rows = shards.shard_documents(documents.where("length(text) < 9000 OR text IS NULL")).collect()
    load, slots, homes = {}, {}, {}
    for row in rows:
        text = texts[row.doc_id // 3] or ""
        assert (row.size, row.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        load[row.shard] = load.get(row.shard, 0) + row.size
        slots.setdefault(row.shard, []).append(row.slot)
        homes.setdefault(text, set()).add(row.shard)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert all(len(found) == 1 for found in homes.values())
    assert max(load.values()) < 1.3 * sum(load.values()) / 8


def test_many_short_texts_are_numbered_in_slices(spark, monkeypatch):
    monkeypatch.setattr(shards, "SLICE_ROWS", 100, raising=False)
    keys, largest = [], []

    def partition_by(*columns, part=Window.partitionBy):
        keys.append(columns)
        return part(*columns)

    rows = [(k, None if k % 2 else "") for k in range(1000)] + [(k, f"text {k} " * 200) for k in range(1000, 1100)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")

    def with_column(frame, name, column, add=type(documents).withColumn):
        if name == "place":
            largest.append(frame.groupBy(*keys[-1]).count().agg(F.max("count")).first()[0])
        return add(frame, name, column)

    monkeypatch.setattr(shards.Window, "partitionBy", partition_by)
    monkeypatch.setattr(type(documents), "withColumn", with_column)
    found = shards.assign_shards(documents)
    together = found.where("size = 1")
    assert together.select("shard").distinct().count() == 1
    by_shard = found.groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("slots"), F.min("slot").alias("low"), F.max("slot").alias("high"))
    assert all((row.slots, row.low, row.high) == (row.n, 0, row.n - 1) for row in by_shard.collect())
    assert largest and max(largest) < 200


def test_fingerprints_tell_how_alike_texts_are(documents, texts):
    half = F.substring("text", F.lit(1), F.floor(F.length("text") / 2).cast("int"))
    columns = documents.select("doc_id", "text", half.alias("half"), F.upper("text").alias("loud"), F.lit("something else").alias("other"))
    found = by_id(fingerprints.compare(columns, "text", ["half", "loud", "other"]))
    assert len({found[3 * k + 1].fingerprint for k, text in enumerate(texts) if text == texts[0]}) == 1
    for k, text in enumerate(texts):
        row, some = found[3 * k + 1], SPACE.search(text or "")
        assert (row.fingerprint != "") == bool(some)
        assert row.near_other == 0 if some else row.in_other is None
        if "straße" not in (text or ""):  # capital letters of this word are other letters
            assert row.near_loud == 1 and row.fingerprint == row.loud_fingerprint
        assert 0 <= row.near_half <= 1
    long = found[3 * next(k for k, text in enumerate(texts) if text and len(text) > 50_000) + 1]
    assert 0.4 < long.near_half < 0.6 and 0.4 < long.in_half < 0.6


def test_likeness_of_short_texts_is_near_the_exact_one(spark):
    draw = random.Random(11)
    rows = []
    for k in range(200):
        words, others = ([f"{name}{k}x{draw.randrange(10**6)}" for _ in range(60)] for name in "ab")
        rows.append((k, " ".join(words), " ".join(words[:30] + others[:30])))
    found = fingerprints.compare(spark.createDataFrame(rows, "doc_id long, text string, edited string"), "text", ["edited"]).collect()
    exact = 26 / (56 + 56 - 26)
    assert all(row.near_edited > 0 for row in found)
    assert sum(abs(row.near_edited - exact) for row in found) / len(found) < 0.07


def test_url_rules_and_classifier(spark):
    pages = [(1, "http://A.Example.ORG/es/1?x", "example.org/es/", "block"), (2, "https://org/fr/", "org/", "allow"),
             (3, "https://example.org/en/17", "example.org/en/1", "block"), (4, "x://b.com/de/3#top", "com/de/", "block"),
             (5, "http://notexample.org", None, None), (6, None, None, None), (7, "no host", None, None), (8, "http://c.net/de/5", None, "block")]
    pages += [(100 + k, f"https://s{k}.com/{'de' if k % 2 else 'fr'}/{k}", "com/de/" if k % 2 else "com/fr/", None) for k in range(60)]
    found = {row.page_id: row for row in urls.filter_urls(spark.createDataFrame([row[:2] for row in pages], "page_id long, url string")).collect()}
    for page, _, rule, verdict in pages:
        assert found[page].rule == rule and found[page].verdict in ([verdict] if verdict else ["allow", "block"])
    assert (found[1].host, found[1].path, found[6].host, found[7].path) == ("a.example.org", "/es/1", "", "")


def test_toxicity_and_language_on_held_out_rows(spark):
    draw = random.Random(3)
    plain, bad = [f"good{k}" for k in range(50)], ["nasty", "vile", "awful"]  # stand-ins for abusive words
    rows = [(k, " ".join(draw.choices(plain, k=30) + (draw.choices(bad, k=3) if k % 4 == 0 else [])), "a" if k % 2 else "b") for k in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = documents.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    judged = toxicity.score_documents(documents, labels).where("held_out").collect()
    assert all(row.predicted == (row.doc_id % 4 == 0) for row in judged) and judged

    speech = spark.createDataFrame([(k, " ".join(draw.choices(["la", "que", "sur"] if k % 2 else ["und", "der", "zu"], k=9)),
                                     "xx" if k % 2 else "yy") for k in range(200)] + [(900, "123", "xx"), (901, None, None), (902, "la que sur " * 120_000, None)],
                                   "doc_id long, text string, lang string")
    found = by_id(language.held_out_predictions(speech))
    assert all(found[k].lang_pred == ("xx" if k % 2 else "yy") for k in range(200))
    assert found[900].lang_pred == found[901].lang_pred == "und"
    whole = language.byte_runs(pa.array(["la que sur " * 120_000]))[0]
    tree = language.train(speech.where(F.crc32(F.col("doc_id").cast("string")) % 4 != 2))["xx"]
    assert found[902].lang_pred == "xx" and found[902].bits == pytest.approx(tree.bits(whole).sum())


def test_nearest_examples_equal_a_full_scan(spark):
    draw = random.Random(5)
    words = [f"w{int(draw.paretovariate(0.6))}" for _ in range(3000)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(300)]
    rows = list(enumerate(texts + texts[:20])) + [(3, texts[3]), (None, "w1"), (900, None), (901, ""), (902, "unseen"), (903, "W1 w1")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 3 % 2) for k in range(320) if k % 7] + [(None, 1), (5, None), (5, 0), (901, 1)], "doc_id long, toxic int")
    index = toxicity.build_index(documents, labels)

    bags = [Counter(ALPHANUMERIC.findall((text or "").translate(SMALL))) for _, text in rows]
    spread = Counter(word for bag in bags for word in bag)
    known = {row[0]: bag for row, bag in zip(rows, bags) if row[0] in set(index.examples.tolist())}
    seen = {word for bag in known.values() for word in bag}

    def vector(bag):
        weights = {w: (1 + math.log(n)) * math.log((1 + len(rows)) / spread[w]) for w, n in bag.items() if w in seen}
        norm = math.sqrt(sum(x * x for x in weights.values()))
        return {w: x / norm for w, x in weights.items()}

    examples = {key: vector(bag) for key, bag in known.items()}
    assert len(examples) == sum(1 for k in range(320) if k % 7) + 1
    judged = documents.select("doc_id", "text", toxicity.toxicity(F.col("text"), index, evidence=100).alias("found")).collect()
    for row in judged:
        query = vector(Counter(ALPHANUMERIC.findall((row.text or "").translate(SMALL))))
        scan = sorted(((-sum(x * example.get(w, 0) for w, x in query.items()), key) for key, example in examples.items()))
        expected = [-cosine for cosine, _ in scan[:index.neighbours] if cosine < 0]
        assert row.found.cosines == pytest.approx(expected, abs=1e-5)
        exact = {key: -cosine for cosine, key in scan}
        assert [exact[key] for key in row.found.examples] == pytest.approx(expected, abs=2e-6)  # nearly equal cosines are ties
        assert 0 <= row.found.score <= 1 and (expected or row.found.score == pytest.approx(index.base))


def test_texts_with_letters_stay_without_language_labels(documents, texts):
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    kept = {row.doc_id for row in language.keep_identified(unlabelled).select("doc_id").collect()}
    assert kept == {3 * k + 1 for k, text in enumerate(texts) if any(letter.isalpha() for letter in text or "")}


def test_empty_tables_give_empty_results(spark, empty, ranks):
    benchmark, labels = spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([], "doc_id long, toxic int")
    results = [byte_pairs.round_trip(empty, ranks), sections.tokens_by_line(empty, ranks), decontamination.contamination_report(empty, benchmark),
               near_duplicates.near_duplicates(empty), repeats.repeats_report(empty), shards.shard_documents(empty),
               fingerprints.compare(empty, "text", ["source"]), urls.filter_urls(spark.createDataFrame([], "page_id long, url string")),
               toxicity.score_documents(empty, labels), language.held_out_predictions(empty)]
    assert [frame.count() for frame in results] == [0] * len(results)


def test_rows_without_labels_or_benchmark_still_get_answers(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_documents(documents, labels).where("score BETWEEN 0 AND 1").count() == documents.count()
    assert "TOKENIZER_DIR" in os.environ


def test_merged_fingerprints_equal_those_of_all_shingles(spark):
    texts = ["a", "b", "one two three four five", "six words make two shingles here", " ".join(f"w{k}" for k in range(90)), "", None]
    rows = [(a, b) for a in texts for b in texts]
    pairs = spark.createDataFrame(rows, "a string, b string")
    for scale in (2, 64):
        every = [fingerprints.fingerprint(F.col(name), 1) for name in "ab"]
        limit = fingerprints.HASHES // scale
        for row in pairs.select(fingerprints.merged(*(fingerprints.fingerprint(F.col(name), scale) for name in "ab"), scale).alias("merged"),
                                every[0].alias("all_a"), every[1].alias("all_b")).collect():
            union = sorted({*row.all_a, *row.all_b})
            assert row.merged == ([value for value in union if value < limit] or union[:1])


def test_fingerprints_are_shorter_than_their_texts(documents):
    sizes = documents.where(F.length("text") > 200).select(
        F.sum(F.length(fingerprints.as_text(fingerprints.fingerprint(F.col("text"))))).alias("kept"), F.sum(F.length("text")).alias("text")).first()
    assert sizes.kept < sizes.text


def test_benchmark_windows_take_little_memory():
    words = [f"w{k * 7919 % 100003}" for k in range(300_000)]
    texts = [" ".join(words[k:k + 100]) for k in range(0, len(words), 100)]
    windows = decontamination.ItemWindows([str(k) for k in range(len(texts))], texts)
    held = sum(value.nbytes for value in vars(windows).values() if hasattr(value, "nbytes"))
    assert held < 15 * sum(map(len, texts))
    assert windows.items(0) and len(windows.keys) == len(windows.sizes)
