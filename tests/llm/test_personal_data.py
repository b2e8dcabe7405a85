"""Personal data against plain regular expressions and check digits. All data in the texts are made up for the test."""

import hashlib
import random
import re

import pytest

from tremor.llm import personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(x) * (1 + k % 2), 10)) for k, x in enumerate(reversed(digits))) % 10 == 0


VALID = {"email": lambda match: True, "ip": lambda match: all(int(part) <= 255 for part in match.split(".")),
         "card": lambda match: 12 <= len(re.sub(r"\D", "", match)) <= 19 and luhn(re.sub(r"\D", "", match)),
         "phone": lambda match: 9 <= len(re.sub(r"\D", "", match)) <= 15}


@pytest.fixture(scope="module")
def texts() -> list:
    draw = random.Random(11)
    pieces = ["a.b@c.example", "x@y", "@", ".", "+", "-", " ", "  ", "\n", "1.2.3.4", "300.1.1.1", "00255.0.0.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
              "+1 (017) 555-7713", "+49 30 1234 567", "_", "é", "😀", "word", "12", "7", "m@n.org_o@p.net", "5" * 13, "0" * 12, "(", ")"]
    rows = ["".join(draw.choice(pieces) for _ in range(draw.randint(1, 30))) for _ in range(400)]
    return rows + [rows[0], None, "", "a@b.c " * 900, "1" * 6000, "1 2-" * 900, "a" * 6000, "a@" * 2000, "+1" + "(" * 6000, "1." * 2000, "9" * 50 + ".1.1.1"]


def test_equals_plain_expressions(spark, texts):
    frame = spark.createDataFrame([(k, text, "own") for k, text in enumerate(texts)], "doc_id long, text string, found string").repartition(4)
    found = {row.doc_id: row for row in personal_data.personal_data_report(frame).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        spans = sorted((match.start(), rank, kind, match.end()) for rank, kind in enumerate(PATTERNS)
                       for match in re.finditer(PATTERNS[kind], text or "") if VALID[kind](match[0]))
        assert [found[k][f"n_{kind}"] for kind in PATTERNS] == [sum(span[2] == kind for span in spans) for kind in PATTERNS], text
        written = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        assert found[k].base_sha256 == hashlib.sha256(written.encode()).hexdigest(), text


def test_validators_and_words_nearby_decide(spark):
    rows = ["IBAN DE89 3704 0044 0532 0130 00 or GB82WEST12345698765432.", "DE88 3704 0044 0532 0130 00", "number 123-45-6789", "his SSN is 123-45-6789", "call +49 30 1234 567"]
    found = personal_data.personal_data_report(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).orderBy("doc_id").collect()
    kinds = [[span.split(":")[0] for span in row.spans.split(",") if span] for row in found]
    assert kinds == [["iban", "iban"], [], [], ["ssn"], ["phone"]]
    assert found[0].spans.split(",")[0] == "iban:5:32" and found[4].scores == [pytest.approx(1.0)]


def test_no_documents_and_no_python(spark, capsys):
    frame = personal_data.personal_data_report(spark.createDataFrame([], "doc_id string, text string"))
    assert frame.collect() == []
    frame.explain()
    assert "Python" not in capsys.readouterr().out
