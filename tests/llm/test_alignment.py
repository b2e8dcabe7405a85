"""Token alignment against a version that compares every pair of tokens of whole texts."""

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
import sentencepiece
import tokenizers
from hypothesis import given, strategies as st

from tremor.llm import alignment

# Made up for the test: white space, marks of both tokenizers, and signs that only one of them splits.
TEXTS = ["The cat sat on the mat, twice.", "The cat sat on the mat, twice.", None, "", " ", "  two  spaces ", "a\n b\n\n c\td",
         "<s> hi</s> <|endoftext|> [INST]", "x▁y z", "日本語 テスト　ok", "ﬁne ² é 😀😀", "don't 12345 can't", "of " * 900, "w" * 5000]


@pytest.fixture(scope="module")
def models() -> tuple[str, bytes]:
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def whole_text_alignment(rows: list[tuple], models: tuple[str, bytes]) -> Counter:
    """The same results from the libraries' own encodings of whole texts and all overlapping pairs."""
    side_a, side_b = alignment.ByteLevel(models[0]), alignment.Pieces(models[1])
    byte_level, pieces = tokenizers.Tokenizer.from_str(models[0]), sentencepiece.SentencePieceProcessor(model_proto=models[1])
    byte_level.encode_special_tokens = True
    found = []
    for doc_id, text in rows:
        a = byte_level.encode(f" {text or ''}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        bytes_a, bytes_b = [side_a.tokens[k] for k in a], [side_b.tokens[k] for k in b]
        if not text or b"".join(bytes_a) != f" {text}".encode() or b"".join(bytes_b) != f" {text}".encode():
            found.append((doc_id, 0, 0, "", []))
            continue
        ends = [list(accumulate(map(len, side))) for side in (bytes_a, bytes_b)]
        shared = sorted(set(ends[0]) & set(ends[1]))
        groups = [[[str(k) for k, end in zip(ids, side) if low < end <= high] for ids, side in zip((a, b), ends)] for low, high in zip([0, *shared], shared)]
        links, j = [], 0
        for i, end in enumerate(ends[0]):
            begin = end - len(bytes_a[i])
            while ends[1][j] <= begin:
                j += 1
            k = j
            while k < len(b) and ends[1][k] - len(bytes_b[k]) < end:
                links.append((a[i], b[k]))
                k += 1
        found.append((doc_id, len(a), len(b), ";".join("|".join(map(",".join, group)) for group in groups), links))
    count = Counter(link for row in found for link in row[4])
    most = defaultdict(int)
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    return Counter((doc_id, n_a, n_b, groups.count("|"), len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links),
                    hashlib.sha256(groups.encode()).hexdigest() if groups else "") for doc_id, n_a, n_b, groups, links in found)


def test_matches_whole_text_encodings(spark, models, sf0001):
    rows = [*enumerate(TEXTS), (0, TEXTS[0]), (None, "no id")]
    rows += [(row.doc_id + 100, row.text) for row in spark.read.parquet(f"{sf0001}/documents.parquet").limit(60).collect()]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS block", "'x' AS known").repartition(3)
    found = alignment.align_documents(documents, *models)
    assert Counter(map(tuple, found.collect())) == whole_text_alignment(rows, models)


def test_no_documents(spark, models):
    assert alignment.align_documents(spark.createDataFrame([], "doc_id string, text string"), *models).collect() == []


@given(st.lists(st.booleans(), max_size=60), st.lists(st.booleans(), max_size=60))
def test_align_finds_all_shared_ends_and_links(cuts_a, cuts_b):
    length = max(len(cuts_a), len(cuts_b)) + 1
    a, b = ([k + 1 for k, cut in enumerate(cuts) if cut and k + 1 < length] + [length] for cuts in (cuts_a, cuts_b))
    found = alignment.align(a, b)
    assert [a[i] for i in found.shared_a] == [b[j] for j in found.shared_b] == sorted(set(a) & set(b))
    links = {*zip(found.shared_a.tolist(), found.shared_b.tolist()), *zip(found.odd_a.tolist(), found.odd_b.tolist())}
    spans = [list(zip([0, *ends], ends)) for ends in (a, b)]
    assert links == {(i, j) for i, x in enumerate(spans[0]) for j, y in enumerate(spans[1]) if x[0] < y[1] and y[0] < x[1]}
    assert len(links) == len(found.shared_a) + len(found.odd_a)
