"""Fill-in-the-middle training texts, made with a piece table.

A text is never cut up or joined.  It stays in its buffer beside the sentinels, and a list
of pieces (buffer, first code point, length) says what to read in which order.  Cutting
splits a piece in two, an arrangement puts pieces and sentinels in another order, and the
inverse order gives the text back.  Texts and digests are read piece by piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENTINELS = ("<P>", "<S>", "<M>")
#: What each form reads in turn: sentinels by name, and the parts prefix (0), middle (1) and suffix (2).
FORMS = {"psm": ("<P>", 0, "<S>", 2, "<M>", 1), "spm": ("<S>", 2, "<P>", 0, "<M>", 1)}
#: Percentages of texts that are rearranged, and of those that begin with the suffix.
ARRANGED, SUFFIX_FIRST = 90, 20
#: Code points that are encoded at a time.
_CHUNK = 1 << 20


class Piece(NamedTuple):
    """``length`` code points of ``buffer`` from ``start`` on."""

    buffer: str
    start: int
    length: int


def whole(buffer: str) -> list[Piece]:
    return [Piece(buffer, 0, len(buffer))]


def cut(pieces: list[Piece], at: int) -> tuple[list[Piece], list[Piece]]:
    """The pieces before and from code point ``at`` on."""
    before: list[Piece] = []
    for i, (buffer, start, length) in enumerate(pieces):
        if at < length:
            return before + [Piece(buffer, start, at)], [Piece(buffer, start + at, length - at), *pieces[i + 1:]]
        before.append(pieces[i])
        at -= length
    return before, []


def arrange(text: str, form: str, first: int, second: int) -> list[Piece]:
    """``text`` cut at two places, in the order of ``form``; whole if the form is plain."""
    if form == "plain":
        return whole(text)
    prefix, rest = cut(whole(text), first)
    parts = (prefix, *cut(rest, second - first))
    return [piece for item in FORMS[form] for piece in (whole(item) if isinstance(item, str) else parts[item])]


def restore(output: str, form: str) -> list[Piece]:
    """The pieces of ``output`` that are the text it was made of, in the text's order."""
    if form == "plain":
        return whole(output)
    starts: list[int] = []
    for sentinel in FORMS[form][::2]:
        starts.append(output.index(sentinel, starts[-1] if starts else 0) + len(sentinel))
    ends = [start - len(sentinel) for start, sentinel in zip(starts[1:], FORMS[form][2::2])] + [len(output)]
    parts = {part: Piece(output, start, end - start) for part, start, end in zip(FORMS[form][1::2], starts, ends)}
    return [parts[0], parts[1], parts[2]]


def chunks(pieces: list[Piece]) -> Iterator[str]:
    """What the pieces read, in order and at most a million code points at a time."""
    for buffer, start, length in pieces:
        for at in range(start, start + length, _CHUNK):
            yield buffer[at:min(at + _CHUNK, start + length)]


def read(pieces: list[Piece]) -> str:
    return "".join(chunks(pieces))


def digest(pieces: list[Piece]) -> str:
    """SHA-256 of what the pieces read, in UTF-8."""
    found = hashlib.sha256()
    for chunk in chunks(pieces):
        found.update(chunk.encode("utf-8"))
    return found.hexdigest()


def plan(text: str, key: str, seed: int = 1) -> tuple[str, int, int]:
    """Form and cuts of a text, drawn from a hash of ``key``; texts that are empty or hold a sentinel stay plain."""
    drawn = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    one, other, share, order = (int(drawn[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(s in text for s in SENTINELS) or share % 100 >= ARRANGED:
        return "plain", 0, 0
    first, second = sorted((one % (len(text) + 1), other % (len(text) + 1)))
    return "spm" if order % 100 < SUFFIX_FIRST else "psm", first, second


_ARROW = {"string": pa.string(), "bigint": pa.int64()}


def _planned(docs: DataFrame, value: Callable[[str, str, int, int], tuple], fields: dict[str, str], seed: int) -> Column:
    """A struct of ``fields``: ``value`` of every text and its plan."""
    arrow = pa.struct([(name, _ARROW[kind]) for name, kind in fields.items()])

    def run(texts: pa.Array, keys: pa.Array) -> pa.Array:
        given = ((text.as_py() or "", key.as_py() or "") for text, key in zip(texts, keys))
        return pa.array([dict(zip(fields, value(text, *plan(text, key, seed)))) for text, key in given], arrow)

    kind = ",".join(map(":".join, fields.items()))
    return F.arrow_udf(run, f"struct<{kind}>")(docs["text"], docs["doc_id"].cast("string"))


def _lengths(form: str, first: int, second: int) -> tuple[int | None, int | None]:
    return (None, None) if form == "plain" else (first, second - first)


def with_infilling(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``docs`` with ``infilling``, a struct of the training text, its form and the lengths of prefix and middle.

    Null texts count as empty; empty texts and those that hold a sentinel stay plain, with
    null lengths.  The draw depends on ``doc_id`` and ``seed`` alone, so rows that share an
    id, null included, are drawn alike.  Further columns stay; one named ``infilling`` is replaced.
    """
    def value(text: str, form: str, first: int, second: int) -> tuple:
        return read(arrange(text, form, first, second)), form, *_lengths(form, first, second)

    fields = {"text": "string", "form": "string", "prefix_chars": "bigint", "middle_chars": "bigint"}
    return docs.withColumn("infilling", _planned(docs, value, fields, seed))


def infilling_digest(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Form, cuts and digest of every document's training text, and the digest of the text restored from it."""
    def value(text: str, form: str, first: int, second: int) -> tuple:
        arranged = arrange(text, form, first, second)
        return len(text), form, *_lengths(form, first, second), digest(arranged), digest(restore(read(arranged), form))

    fields = {"n": "bigint", "form": "string", "prefix_chars": "bigint", "middle_chars": "bigint", "output_sha256": "string", "restored_sha256": "string"}
    return docs.select("doc_id", _planned(docs, value, fields, seed).alias("found")).select("doc_id", "found.*")
