"""Stages that drop or change documents, on made-up rows with repeated and missing ids."""

import random
from collections import Counter

import pytest

from tremor.llm import language, near_duplicates, repeats

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, cut string, key string, row string"


@pytest.fixture(scope="module")
def prose():
    draw = random.Random(3)
    return [" ".join(draw.choice(["tree", "house", "river"] + [f"w{k}" for k in range(500)]) for _ in range(80)) for _ in range(6)]


def frame(spark, rows):
    return spark.createDataFrame([(doc_id, text, "en", None, None if text is None else len(text), "mine", "k", "r") for doc_id, text in rows], SCHEMA).repartition(3)


def test_one_row_of_each_group_stays_with_unclear_ids(spark, prose):
    rows = [(1, prose[0]), (1, prose[0]), (1, prose[1]), (2, prose[1]), (None, prose[2]), (None, prose[3]), (None, prose[3]), (3, None), (3, None), (4, "")]
    kept = near_duplicates.keep_one_of_each(frame(spark, rows))
    assert kept.columns == SCHEMA.replace(",", "").split(" ")[::2]
    assert Counter(row.text for row in kept.collect()) == Counter([*prose[:4], None, None, ""])
    clear = near_duplicates.keep_one_of_each(frame(spark, [(5, prose[0]), (4, prose[0]), (9, prose[1])])).collect()
    assert {row.doc_id for row in clear} == {4, 9}


def test_every_row_stays_when_repeats_are_cut(spark, prose):
    rows = [(1, prose[0]), (1, prose[0]), (None, f"{prose[0]} new  end"), (2, "short  text"), (3, None), (4, "")]
    cut = repeats.remove_repeats(frame(spark, rows))
    assert Counter((row.doc_id, row.text, row.n_chars, row.cut, row.key, row.row) for row in cut.collect()) == Counter(
        (doc_id, text, None if text is None else len(text), "mine", "k", "r") for doc_id, text in [(1, ""), (1, ""), (None, "new end"), (2, "short  text"), (3, None), (4, "")])


def test_texts_in_no_learned_language_go(spark, prose):
    rows = [*enumerate(prose * 3), (50, "漢字仮名交じり文の例です。" * 9), (51, "123 456"), (52, None), (53, ""), (None, prose[0])]
    documents = frame(spark, rows).selectExpr("doc_id", "text", "if(doc_id < 50, lang, null) AS lang", "cut AS found")
    assert Counter(row.doc_id for row in language.keep_identified(documents).collect()) == Counter([*range(18), None])
