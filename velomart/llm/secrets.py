"""Finding credentials in texts, including those that only count together with others.

Some parts of a credential are plain to see: a value assigned to ``password``, an
``AKIA`` access key, a long hexadecimal run.  Others look like ordinary text on their
own: a random-looking word, a user name, an address of a service.  These weak parts are
reported only where parts that complete them stand close by in the same paragraph: a
random-looking word next to an identifier, a user name next to a secret, an address
next to both.  The parts of a text are joined as intervals, by a search in the sorted
intervals of each role, so a text with very many parts takes no more than n log n steps.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velomart.llm.batches import of_texts

BASE_KINDS = ("assign", "access", "hex")
LINKED_KINDS = ("word", "login", "endpoint")
#: Characters that may lie between two parts of one credential.
REACH = 200

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_LOGIN = re.compile(r"""\b(?:user(?:_?name)?|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""", re.I | re.A)
_ENDPOINT = re.compile(r"""\b[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]{4,}|\bhost["']?\x20*[:=]\x20*["']?[\w.-]{4,}""", re.A)
_WORD = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}")
_PARAGRAPH = re.compile(r"\n[ \t\r]*\n")

Span = tuple[int, int]


def _touches(spans: list[Span], start: int, end: int) -> bool:
    """Whether one of ``spans`` (sorted, apart from each other) shares a character with start:end."""
    i = bisect_left(spans, (end,))
    return i > 0 and spans[i - 1][1] > start


def _apart(spans: list[Span]) -> list[Span]:
    """``spans`` in order, overlapping ones made one."""
    apart: list[Span] = []
    for start, end in sorted(spans):
        if apart and start < apart[-1][1]:
            apart[-1] = apart[-1][0], max(end, apart[-1][1])
        else:
            apart.append((start, end))
    return apart


def find_spans(text: str | None, reach: int = REACH) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every credential part in ``text``, by start, then kind; end exclusive."""
    if not text:
        return []
    assigns = "=" in text or ":" in text
    found = {
        "assign": [m.span() for m in _ASSIGN.finditer(text) if len(m[2]) >= 8] if assigns else [],
        "access": [m.span() for m in _ACCESS.finditer(text)] if "AKIA" in text else [],
        "hex": [m.span() for m in _HEX.finditer(text)],
    }
    plain = _apart([s for spans in found.values() for s in spans])
    logins = [m.span() for m in _LOGIN.finditer(text)] if assigns else []
    if plain or logins:
        weak = {kind: [s for s in spans if not _touches(plain, *s)] for kind, spans in (
            ("word", [m.span() for m in _WORD.finditer(text)]), ("login", logins),
            ("endpoint", [m.span() for m in _ENDPOINT.finditer(text)] if assigns else []))}
        found |= _complete(text, found, weak, reach)
    order = {kind: i for i, kind in enumerate((*BASE_KINDS, *LINKED_KINDS))}
    return sorted(((k, *s) for k, spans in found.items() for s in spans), key=lambda x: (x[1], order[x[0]]))


def _complete(text: str, plain: dict[str, list[Span]], weak: dict[str, list[Span]], reach: int) -> dict[str, list[Span]]:
    """The weak parts that others complete within ``reach`` characters of the same paragraph."""
    breaks = [m.start() for m in _PARAGRAPH.finditer(text)]
    identifiers = _apart(plain["access"] + weak["login"])
    secrets = _apart(plain["assign"] + plain["hex"] + weak["word"])

    def beside(spans: list[Span], part: Span) -> bool:
        i = bisect_left(spans, part)  # as they lie apart, the nearest ones stand here
        return any(max(a, part[0]) - min(b, part[1]) <= reach
                   and bisect_left(breaks, min(a, part[0])) == bisect_left(breaks, max(a, part[0]))
                   for a, b in spans[max(0, i - 1):i + 1])

    return {
        "word": [s for s in weak["word"] if beside(identifiers, s)],
        "login": [s for s in weak["login"] if beside(secrets, s)],
        "endpoint": [s for s in weak["endpoint"] if beside(identifiers, s) and beside(secrets, s)],
    }


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _spans(texts: pa.Array) -> pa.Array:
    return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t.as_py())] for t in texts], _SPANS)


def _redacted(texts: pa.Array) -> pa.Array:
    return pa.array([redact(t.as_py()) for t in texts], pa.string())


def redact(text: str | None) -> str | None:
    """``text`` with every credential part replaced by its kind in brackets."""
    parts, at = [], 0
    for kind, start, end in find_spans(text):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def with_secret_spans(docs: DataFrame, text: str = "text", spans: str = "secret_spans") -> DataFrame:
    """``docs`` with the credential parts of every whole text, as an array of (kind, start, end).

    Positions count code points and ends are exclusive.  A null or empty text has an
    empty array.  Rows are looked at one by one, so repeated rows and ids, null ids and
    further columns make no difference; a column already named ``spans`` is replaced.
    """
    return of_texts(docs).withColumn(spans, F.arrow_udf(_spans, "array<struct<kind:string,start:int,end:int>>")(text))


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every credential part in ``text`` replaced by its kind; null texts stay null."""
    return of_texts(docs).withColumn(text, F.arrow_udf(_redacted, "string")(text))


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts of plain credential parts, their digest, and all parts found."""
    def counted(kind: str) -> Column:
        return F.size(F.filter("secret_spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("secret_spans", lambda s: s.kind.isin(*BASE_KINDS))
    return with_secret_spans(docs.select("doc_id", "text")).select(
        "doc_id", *map(counted, BASE_KINDS), F.sha2(joined_spans(plain), 256).alias("base_sha256"),
        joined_spans(F.col("secret_spans")).alias("spans"))
