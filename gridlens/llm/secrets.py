"""Secrets in text: known formats, and literals that reach a sensitive name.

Three formats are found wherever they stand.  Beyond them, source and
configuration text is read as pairs of a name and a literal (``name = "x"``,
``name: str = "x"``, ``conf["name"] = "x"``, ``name: x``, ``"name" => 'x'``,
``name = getenv("KEY", "x")``).  A name given as a value stands for its own
literal, written before or after, so a secret is found where it is written
even if it only reaches its sensitive name through constants.  A literal is reported
when the name's sensitivity and the literal's randomness together suffice.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from math import log2
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from gridlens.llm.words import texts

#: Known formats: kind, pattern, group that is measured, its least length.
FORMATS = (
    ("assign", re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)
KINDS = [kind for kind, *_ in FORMATS] + ["literal"]

#: A name, perhaps as a quoted key or with a type, an assignment sign, and a quoted literal, a call or a bare value.
PAIR = re.compile(
    r"""(?<![\w.-])(?P<name>[A-Za-z_][\w.-]*+)["']?\]?[ \t]*+"""
    r"""(?::[ \t]*+[A-Za-z_](?:[\w.?]|[ \t]*+\|[ \t]*+|\[(?:[^\[\]\n]|\[[^\[\]\n]*+\])*+\]|<[^<>\n]*+>)*+"""
    r"""(?=[ \t]++=[ \t]|=[ \t]*+["'])[ \t]*+)?"""
    r"""(?:=>|:=|[:=])[ \t]*+"""
    r"""(?:"(?P<double>[^"\n]*+)"|'(?P<single>[^'\n]*+)'|"""
    r"""(?P<function>[A-Za-z_][\w.]*+)(?=\((?P<arguments>(?:[^()"'\n]|"[^"\n]*+"|'[^'\n]*+'|\([^()\n]*+\))*+)\))|"""
    r"""(?P<bare>[^\s"',;(){}\[\]]++)(?![(\[]))""", re.A)

#: A literal that a call is given by position.
ARGUMENT = re.compile(r"""[(,][ \t]*+(?:"(?P<double>[^"\n]*+)"|'(?P<single>[^'\n]*+)')""")

#: Calls whose first argument names the value that is looked up; the next is its default.
LOOKUPS = frozenset(["get", "getenv", "getProperty", "getOrDefault", "pop", "setdefault"])

#: How surely a part of a name marks a secret, from 0 to 1.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 0.9, "credential": 0.9,
    "credentials": 0.9, "apikey": 0.9, "token": 0.8, "auth": 0.6, "key": 0.5, "signature": 0.5, "cookie": 0.4,
}
NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

#: Values that hold the place of a secret.
PLACEHOLDER = re.compile(r"(?i)[$<%{].*|x+|\*+|\.+|null|none|true|false|undefined|change_?me|example|your[_-].*")

#: Least sum of sensitivity and randomness, and least length, of a reported literal.
LEAST_SCORE = 1.2
LEAST_LENGTH = 6


class Span(NamedTuple):
    """A finding: its place in code points, end exclusive."""

    start: int
    end: int
    kind: str


def known_formats(text: str) -> list[Span]:
    """Leftmost matches of each known format that are long enough."""
    return [
        Span(*match.span(), kind)
        for kind, pattern, group, least in FORMATS
        for match in pattern.finditer(text)
        if match.end(group) - match.start(group) >= least
    ]


def sensitivity(name: str) -> float:
    parts = [part.lower() for part in NAME_PARTS.findall(name)]
    return max((SENSITIVE.get(part, 0.0) for part in parts), default=0.0)


def randomness(literal: str) -> float:
    """Total entropy of the characters, as a share of 64 bits; 1 at most."""
    n = len(literal)
    bits = -sum(count * log2(count / n) for count in Counter(literal).values())
    return min(1.0, bits / 64)


class Value(NamedTuple):
    """What a name is given: a place in the text, and whether it is written without quotes."""

    start: int
    end: int
    bare: bool


def assigned_values(text: str) -> Iterator[tuple[str, Value]]:
    """Names with the values they are given, in order; a call gives its literal arguments."""
    for pair in PAIR.finditer(text):
        if pair["function"] is None:
            kind = next(kind for kind in ("double", "single", "bare") if pair[kind] is not None)
            yield pair["name"], Value(*pair.span(kind), kind == "bare")
            continue
        start, end = pair.span("arguments")
        literals = list(ARGUMENT.finditer(text, start - 1, end))
        for literal in literals[pair["function"].rpartition(".")[2] in LOOKUPS :]:
            yield pair["name"], Value(*literal.span("single" if literal["double"] is None else "double"), False)


def with_constants(text: str, pairs: list[tuple[str, Value]]) -> Iterator[tuple[str, Value]]:
    """``pairs`` with every name that is given as a value replaced by what it was last, or else is next, given."""
    for step in (1, -1):  # forwards for constants given before their use, then backwards for the others
        given: dict[str, Value] = {}
        for i in range(len(pairs))[::step]:
            name, value = pairs[i]
            if value.bare:
                value = given.get(text[value.start : value.end], value)
            given[name] = value
            pairs[i] = name, value
    return iter(pairs)


def sensitive_literals(text: str) -> Iterator[Span]:
    """Literals that reach a sensitive name, directly or through constants."""
    known: dict[Value, float] = {}
    for name, value in with_constants(text, list(assigned_values(text))):
        if value.end - value.start >= LEAST_LENGTH:
            known[value] = max(known.get(value, 0.0), sensitivity(name))
    for value, sensitive in known.items():
        literal = text[value.start : value.end]
        if sensitive and not PLACEHOLDER.fullmatch(literal) and sensitive + randomness(literal) >= LEAST_SCORE:
            yield Span(value.start, value.end, "literal")


def find_secrets(text: str) -> list[Span]:
    """All findings by place; literals that overlap a known format are not listed again."""
    found = known_formats(text)
    starts, ends = [], []  # places of known formats, joined where they overlap
    for start, end, _ in sorted(found):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    for span in sensitive_literals(text):
        before = bisect_left(starts, span.end)
        if before == 0 or ends[before - 1] <= span.start:
            found.append(span)
    return sorted(found, key=lambda span: (span.start, KINDS.index(span.kind)))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, secrets)`` per row: an array of ``kind, start, end`` in order of place.

    Places count code points of the whole text.  A null or empty text has
    none.  Repeated rows stay, and an empty table gives an empty one.
    """
    docs = docs.select(id_col, text_col)
    secret = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[span._asdict() for span in find_secrets(text)] for text in texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, secret)], names=[id_col, "secrets"])

    return docs.mapInArrow(scan, f"`{id_col}` {docs.schema[0].dataType.simpleString()}, "
                                 "secrets array<struct<kind: string, start: bigint, end: bigint>>")
