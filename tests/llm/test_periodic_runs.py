"""Runs of repeated words against a search over all periods and places."""

import hashlib
import random
import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from tremor.llm import periodic_runs


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run."""
    found = {}
    for period in range(1, len(words) // periodic_runs.REPEATS + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(periodic_runs.LENGTH, periodic_runs.REPEATS * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.tuples(st.text("ab", min_size=1, max_size=6), st.integers(1, 9)), max_size=6), min_size=1, max_size=4))
def test_finds_every_run(texts):
    words = [[letter for part, times in text for letter in part * times] for text in texts]
    first = np.cumsum([0, *map(len, words)])
    start, end, period = periodic_runs.find_runs(np.array([ord(x) for text in words for x in text], np.int64), first)
    wanted = [(first[k] + run[0], run[1], run[2]) for k, text in enumerate(words) for run in all_runs(text)]
    assert list(zip(start.tolist(), (end - start).tolist(), period.tolist())) == wanted


def test_words_that_avoid_repetition_have_no_runs():
    word = np.array([bin(k).count("1") % 2 for k in range(1 << 14)])  # no stretch follows itself more than once
    assert periodic_runs.find_runs(word, np.array([0, len(word)])).shape == (3, 0)


@pytest.fixture(scope="module")
def texts() -> list:
    """Made-up prose with stretches that repeat, copies, and odd rows."""
    draw = random.Random(5)
    prose = lambda n: [draw.choice(["the", "The", "été", "a", "b"] + [f"w{k}" for k in range(60)]) for _ in range(n)]
    rows = [" ".join(prose(draw.randint(0, 90)) + prose(draw.randint(1, 20)) * draw.randint(1, 9) + prose(draw.randint(0, 30))) for _ in range(60)]
    return rows + rows[:5] + [None, "", " \n", "one", "a " * 5, "a\tb " * 3, " a\n" * 6, "no " * 3000, " ".join(prose(4000) + prose(700) * 5)]


def test_report_equals_search_over_all_periods(spark, texts):
    frame = spark.createDataFrame([(k, text, 1, "x") for k, text in enumerate(texts)], "doc_id long, text string, start int, runs string").repartition(3)
    found = {row.doc_id: row for row in periodic_runs.runs_report(frame).collect()}
    assert len(found) == len(texts)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        top = max(runs, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2]), default=(None,) * 3)
        assert tuple(found[k]) == (k, len(runs), *top, 1000 * top[1] // top[2] if runs else None,
                                   digest("".join("%d,%d,%d\n" % run for run in runs)), digest(" ".join(x for i, x in enumerate(words) if i not in dropped)))


def test_no_documents(spark):
    assert periodic_runs.runs_report(spark.createDataFrame([], "doc_id string, text string")).collect() == []
