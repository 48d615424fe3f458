"""Byte-pair encoding and decoding by forced boundaries.

Two neighbouring bytes that stand side by side in no token of the vocabulary can never be
merged across, so a text is certain to be cut between them.  Together with the cuts of
the tokenizer's word pattern this leaves short fragments.  Each is encoded on its own,
once for all its repetitions that a task remembers, and the ids are put in a row.  The
result equals that of the tokenizers library on the whole text.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from velomart.llm.batches import of_texts

#: Up to here all of Unicode's versions agree; texts with later characters are cut into words by the library itself.
_AGREED = 0x24F


def _word_pattern() -> re.Pattern:
    """The word pattern of byte-level tokenizers, for characters up to _AGREED."""
    def those(*kinds: str) -> str:
        return "".join(re.escape(c) for c in map(chr, range(_AGREED + 1)) if unicodedata.category(c)[0] in kinds)

    letters, numbers, spaces = those("L"), those("N"), "\t-\r \x85\xa0"
    return re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
                      f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


_WORDS, _FURTHER = _word_pattern(), re.compile(f"[^\0-{chr(_AGREED)}]")
#: Fragments that a task remembers, at most this many at a time.
_REMEMBERED = 1 << 19


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: itself where printable, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Fragments(dict):
    """The ids of words, encoded when first asked for; a full memory starts anew."""

    def __init__(self, merger, ids: dict[str, bytes], joined: set[str]):
        super().__init__()
        self._merger, self._ids, self._joined = merger, ids, joined
        self._letters = {b: c for b, c in _byte_letters().items() if chr(b) != c}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _REMEMBERED:
            self.clear()
        letters = word.encode("utf-8").decode("latin-1").translate(self._letters)
        tokens = [t.value for fragment in self.cut(letters) for t in self._merger.tokenize(fragment)]
        found = self[word] = b"".join(map(self._ids.__getitem__, tokens))
        return found

    def cut(self, letters: str) -> list[str]:
        """``letters`` (one for each byte) in parts, apart wherever no token holds the two neighbours."""
        pairs = list(map(add, letters, letters[1:]))
        if all(map(self._joined.__contains__, pairs)):
            return [letters]
        cuts = [0, *(i for i, pair in enumerate(pairs, 1) if pair not in self._joined), len(letters)]
        return [letters[a:b] for a, b in zip(cuts, cuts[1:])]


class ByteBpe:
    """Encoder and decoder for a byte-level BPE file of the tokenizers library, given as its JSON text."""

    def __init__(self, model: str):
        described, tokenizer = json.loads(model), Tokenizer.from_str(model)
        byte = {c: b for b, c in _byte_letters().items()}
        vocabulary = described["model"]["vocab"]
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        tokens = {i: bytes(byte[c] for c in token) for token, i in vocabulary.items()}
        tokens |= {i: token.encode() for token, i in special.items()}
        self._bytes = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(max(tokens) + 1)), np.uint8)
        self._sizes = np.array([len(tokens.get(i, b"")) for i in range(max(tokens) + 1)])
        self._starts = self._sizes.cumsum() - self._sizes
        self._special = {t: i.to_bytes(4, "little") for t, i in special.items()}
        self._split = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self._cutter = tokenizer.pre_tokenizer
        self._fragments = _Fragments(tokenizer.model, {t: i.to_bytes(4, "little") for t, i in vocabulary.items()},
                                     {t[i:i + 2] for t in vocabulary for i in range(len(t) - 1)})

    def _plain(self, text: str) -> bytes:
        if _FURTHER.search(text):
            words = [text[a:b] for _, (a, b) in self._cutter.pre_tokenize_str(text)]
        else:
            words = _WORDS.findall(text)
        return b"".join(map(self._fragments.__getitem__, words))

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as unsigned 32-bit integers, little-endian."""
        if self._split is None:
            return self._plain(text)
        out, at = [], 0
        for found in self._split.finditer(text):
            out += [self._plain(text[at:found.start()]), self._special[found[0]]]
            at = found.end()
        return b"".join([*out, self._plain(text[at:] if at else text)])

    def decode(self, ids: bytes) -> str:
        """The text that ``ids`` stand for; bytes that are no UTF-8 become U+FFFD."""
        ids = np.frombuffer(ids, "<u4")
        sizes = self._sizes[ids]
        ends = sizes.cumsum()
        places = np.repeat(self._starts[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        return self._bytes[places].tobytes().decode("utf-8", "replace")


@lru_cache(1)
def _coder(name: str) -> ByteBpe:
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return ByteBpe(file.read())


def with_token_ids(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, the ids of every whole text, and ``decoded``, the text they stand for.

    ``model_path`` names a byte-level BPE file of the tokenizers library; special tokens
    in a text get their ids.  Ids are packed as little-endian unsigned 32-bit integers.
    Null and empty texts have no ids and decode to an empty text.  Rows are encoded one
    by one, so repeated rows, null ids and further columns make no difference; columns of
    the two names are replaced.
    """
    name = _sent(docs, model_path)

    def code(texts: pa.Array) -> pa.Array:
        coder = _coder(name)
        ids = [coder.encode(x.as_py() or "") for x in texts]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(coder.decode, ids), pa.string())], ["ids", "text"])

    coded = of_texts(docs).withColumn("_coded", F.arrow_udf(code, "struct<ids:binary,text:string>")(text))
    return coded.withColumn("token_ids", F.col("_coded.ids")).withColumn("decoded", F.col("_coded.text")).drop("_coded")


def decode_ids(table: DataFrame, model_path: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``table`` with the text that packed token ids stand for; null ids have a null text."""
    name = _sent(table, model_path)

    def decode(packed: pa.Array) -> pa.Array:
        coder = _coder(name)
        return pa.array([None if x.as_py() is None else coder.decode(x.as_py()) for x in packed], pa.string())

    return of_texts(table).withColumn(text, F.arrow_udf(decode, "string")(ids))


def _sent(docs: DataFrame, model_path: str) -> str:
    """Send the model file to every executor; its name there."""
    docs.sparkSession.sparkContext.addFile(model_path)
    return model_path.rstrip("/").rsplit("/", 1)[-1]


def encoding_digest(docs: DataFrame, model_path: str) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the text decoded from them."""
    return with_token_ids(docs.select("doc_id", "text"), model_path).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
