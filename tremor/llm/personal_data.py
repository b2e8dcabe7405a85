"""Personal data in texts: where e-mail addresses, card numbers and the like stand.

A regular expression proposes spans of each kind, a validator confirms them (ranges, digit counts, Luhn's
check digit for cards, the remainder by 97 for bank accounts), and words nearby add to the score. A kind
whose numbers are easily something else, such as a social security number, only counts with such a word.

All of it is built from Spark's own functions. Expressions are written so that a match never tries the
same characters twice: repetitions give nothing back, and a match starts at the first character that fits.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spans that score less are dropped.
LEAST_SCORE = 0.5
#: What a word nearby adds to a score, and how many characters before and after a span are searched for it.
CONTEXT_SCORE, CONTEXT_CHARS = 0.3, 40
#: Spans whose places are added up together; a text's work grows with the square of its spans over this number.
SPANS_ADDED = 256


class Kind(NamedTuple):
    """A kind of personal data; ``valid`` is an SQL condition on a match, which it calls ``m``."""

    name: str
    pattern: str
    valid: str
    score: float
    context: str


def _let(name: str, value: str, body: str) -> str:
    """SQL of ``body``, with ``name`` for a value that is computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


_DIGITS = "regexp_replace(m, '[^0-9]', '')"
#: Every number of a dotted address is 255 at most.
_BYTES = r"forall(split(m, r'\.'), part -> length(ltrim('0', part)) < 3 OR (length(ltrim('0', part)) = 3 AND ltrim('0', part) <= '255'))"
#: An account number, with its first four signs moved to the end and letters read as 10 to 35, leaves 1 by 97.
_ACCOUNT = _let("signs", "replace(m, ' ', '')", """
    aggregate(sequence(1, length(signs)), 0, (rest, i) -> int(
        (if(substr(signs, (i + 3) % length(signs) + 1, 1) <= '9', 10, 100) * rest
         + ascii(substr(signs, (i + 3) % length(signs) + 1, 1)) - if(substr(signs, (i + 3) % length(signs) + 1, 1) <= '9', 48, 55)) % 97)) = 1""")

#: Kinds in the order in which spans with the same start are listed.
KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "true", 0.9, r"mail|contact|kontakt|correo|write to"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _BYTES, 0.6, r"\bip\b|address|adresse|host|server|login"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){11,}+", f"length({_DIGITS}) BETWEEN 12 AND 19 AND luhn_check({_DIGITS})", 0.7,
         r"card|karte|carte|tarjeta|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", f"length({_DIGITS}) BETWEEN 9 AND 15", 0.7, r"phone|call|tel|fax|mobil|cell"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}+|(?: [A-Z0-9]{4})(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}){1,6}+(?: [0-9][A-Z0-9]{0,2})?+)(?![A-Za-z0-9])",
         _ACCOUNT, 0.9, r"iban|account|konto|compte|cuenta|bank"),
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", "true", 0.3, r"\bssn\b|social security|tax id"),
]
#: The kinds that every text is searched for alike; the others follow them.
BASE = 4

_SPANS = "array<struct<start:bigint,rank:int,end:bigint,kind:string,score:double>>"


def _sum(values: str) -> str:
    return f"aggregate({values}, 0L, (total, value) -> total + value)"


#: For each entry of ``sizes``, the sum of those before it: of whole parts first, then inside its own part.
_SUMS_BEFORE = _let("parts", f"sequence(0, int((size(sizes) - 1) / {SPANS_ADDED}))", _let(
    "sums", f"transform(parts, k -> {_sum(f'slice(sizes, k * {SPANS_ADDED} + 1, {SPANS_ADDED})')})", _let(
        "offsets", f"transform(parts, k -> {_sum('slice(sums, 1, k)')})",
        f"transform(sizes, (one, i) -> offsets[int(i / {SPANS_ADDED})] + {_sum(f'slice(sizes, i - i % {SPANS_ADDED} + 1, i % {SPANS_ADDED})')})")))


def _spans(text: str, rank: int, kind: Kind) -> str:
    """SQL of the confirmed spans of one kind. The text between two matches gives their places and the words nearby."""
    nearby = f"lower(concat(right(between[i], {CONTEXT_CHARS}), ' ', left(between[i + 1], {CONTEXT_CHARS})))"
    score = f"{kind.score}D + if({nearby} RLIKE r'{kind.context}', {min(CONTEXT_SCORE, 1 - kind.score):.3f}D, 0D)"
    span = _let("m", "found[i]", f"""if({kind.valid}, named_struct(
        'start', before + length(between[i]), 'rank', {rank}, 'end', before + length(between[i]) + length(m), 'kind', '{kind.name}', 'score', {score}), NULL)""")
    sizes = "transform(found, (m, i) -> bigint(length(between[i]) + length(m)))"
    placed = _let("sizes", sizes, f"filter(transform({_SUMS_BEFORE}, (before, i) -> {span}), one -> one.score >= {LEAST_SCORE})")
    return _let("found", f"regexp_extract_all({text}, r'{kind.pattern}', 0)", f"""
        if(exists(found, m -> {kind.valid}), {_let("between", f"split({text}, r'{kind.pattern}', -1)", placed)}, cast(array() AS {_SPANS}))""")


def personal_data(text: str) -> Column:
    """Spans of personal data in a text column, sorted by start, then in the order of ``KINDS``.

    An array of ``start`` and ``end`` in code points (end exclusive), ``kind``, its ``rank`` in ``KINDS``, and
    ``score`` from 0 to 1. Spans of one kind never overlap. A null or empty text has none.
    """
    found = [_spans(f"coalesce(`{text}`, '')", rank, kind) for rank, kind in enumerate(KINDS)]
    return F.expr(f"array_sort(concat({', '.join(found)}))")


def personal_data_report(documents: DataFrame, text: str = "text") -> DataFrame:
    """How much personal data every document holds, and where.

    ``base_sha256`` digests the spans of the first four kinds, written as ``kind:start:end`` with commas between;
    ``spans`` lists those of all kinds, and ``scores`` their scores. Repeated rows are kept, whatever their ``doc_id``.
    """
    write = lambda spans: f"array_join(transform({spans}, one -> concat_ws(':', one.kind, one.start, one.end)), ',')"
    return documents.select("doc_id", personal_data(text).alias("found")).selectExpr(
        "doc_id", *(f"bigint(size(filter(found, one -> one.rank = {rank}))) AS n_{kind.name}" for rank, kind in enumerate(KINDS[:BASE])),
        f"sha2({write(f'filter(found, one -> one.rank < {BASE})')}, 256) AS base_sha256", f"{write('found')} AS spans", "found.score AS scores")
