"""Finds personal data by expanding from anchors.

One pass of an Aho-Corasick automaton finds at-signs, plus signs, digits, web
schemes and words that announce an account or a secret. From each anchor a small
parser reads outwards, so the rest of the text is never looked at twice.

Kinds, in this order: ``email``, ``ip``, ``card`` (13 to 19 digits with a valid
check digit), ``phone`` (international, 9 to 15 digits), ``account`` (an IBAN or
number announced as one), ``login`` (a web address with a user's name) and
``secret`` (a value assigned to a token, key or password). Spans of one kind don't
overlap; those of different kinds may. Null and empty texts have none. Repeated
rows are searched each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rhythmlake.llm.spans import pieces
from rhythmlake.sources.tables import read_table

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "account", "login", "secret")

ACCOUNT_CUES = ("account", "acct", "iban", "konto", "compte", "cuenta", "ssn")
SECRET_CUES = ("token", "password", "passwd", "secret", "api_key", "apikey")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?:[ ]?(?:number|no\.?|nr\.?|#))?[ ]?[:=#]?[ ]?([A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?|[0-9](?:[ -]?[0-9]){5,19})(?![A-Za-z0-9])")
_LOGIN = re.compile(r"://[^\s/@:?#]+(?::[^\s/@?#]*)?@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*(?:[:/?#][^\s\"'<>]*)?")
_VALUE = re.compile(r"[ ]?[:=][ ]?[\"']?([A-Za-z0-9_./+-]{8,})")


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in (("@", "@"), ("+", "+"), ("0", "0123456789"), (":", ["://"])):
        for word in words:
            found.add_word(word, (kind, len(word)))
    for kind, cues in (("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        for cue in cues:
            for word in {cue, cue.capitalize(), cue.upper()}:
                found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def valid_card(digits: str) -> bool:
    """Luhn's check: every second digit from the right doubled, the sum of all figures a multiple of ten."""
    doubled = sum(2 * int(d) - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def valid_iban(value: str) -> bool:
    """The country and check digits moved to the end and letters as 10 to 35 leave 1 when divided by 97."""
    value = value.replace(" ", "")
    return 15 <= len(value) <= 34 and int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind (its place in ``KINDS``), start and end of each find, in this order."""
    out = []
    free = [0] * len(KINDS)

    def add(kind: int, start: int, end: int, valid: bool = True) -> None:
        free[kind] = end
        if valid:
            out.append((kind, start, end))

    for last, (kind, length) in _anchors().iter(text):
        at = last - length + 1
        if kind == "0":
            if at >= free[1]:
                if found := _IP.match(text, at):
                    add(1, at, found.end(), all(len(p) <= 3 and int(p) <= 255 for p in (g.lstrip("0") or "0" for g in found.groups())))
                else:
                    # No later digit of this number can begin an address either.
                    free[1] = _DIGITS.match(text, at).end()
            if at >= free[2] and (found := _CARD.match(text, at)):
                digits = re.sub("[ -]", "", found[0])
                add(2, at, found.end(), 13 <= len(digits) <= 19 and valid_card(digits))
        elif kind == "@":
            start = at
            while start > free[0] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (found := _DOMAIN.match(text, at + 1)):
                add(0, start, found.end())
        elif kind == "+":
            if at >= free[3] and (found := _PHONE.match(text, at)):
                add(3, at, found.end(), 9 <= sum(c.isdigit() for c in found[0]) <= 15)
        elif kind == ":":
            start = at
            while start > free[5] and text[start - 1] in _SCHEME:
                start -= 1
            if start < at and (found := _LOGIN.match(text, at)):
                add(5, start, found.end())
        elif kind == "account":
            if at >= free[4] and (found := _NUMBER.match(text, last + 1)):
                add(4, found.start(1), found.end(1), found[1][0].isdigit() or valid_iban(found[1]))
        elif at >= free[6] and (found := _VALUE.match(text, last + 1)):
            add(6, found.start(1), found.end(1))
    return sorted(out)


SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
)


def find_personal_data(docs: DataFrame, keep: tuple[str, ...] | list[str] = ("doc_id",)) -> DataFrame:
    """Each document's ``keep`` columns as ``row`` and its ``spans``: kind, start and end in characters, by kind and start."""
    source = docs.select(F.struct(*[docs[c] for c in keep]).alias("row"), docs["text"].alias("text"))
    schema = T.StructType([source.schema["row"], T.StructField("spans", SPANS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in pieces(batches, "text"):
            spans = [[(KINDS[k], a, b) for k, a, b in find_spans(text)] if text else [] for text in batch.column("text").to_pylist()]
            flat = [s for each in spans for s in each]
            bounds = [0]
            for each in spans:
                bounds.append(bounds[-1] + len(each))
            kinds, starts, ends = zip(*flat) if flat else ((), (), ())
            values = pa.StructArray.from_arrays(
                [pa.array(kinds, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], ["kind", "start", "end"]
            )
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)], schema.names)

    return source.mapInArrow(run, schema)


def personal_data_report(spark: SparkSession, tables: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    found = find_personal_data(read_table(spark, tables, "documents"))
    of_kinds = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "row.doc_id",
        *[F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(of_kinds(*PATTERN_KINDS)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
