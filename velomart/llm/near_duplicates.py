"""Similarity join of documents on the Jaccard similarity of their sets of word n-grams.

Equal texts form one class and are compared once.  Every class gets MinHash values of its
n-grams, cut into bands; classes that agree in a whole band share a bucket.  The number of
rows in a band and of bands follow from the share of similar pairs that must meet.  Pairs
of a bucket are then verified on the full n-gram sets.

A bucket may hold a large part of the corpus.  It is cut into chunks, and each pair of
chunks is compared in a task call of its own, which returns counts and a few edges, never
the pairs.  Buckets with the same members count as one, and a pair that shares several
buckets counts in the first of them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.llm.batches import of_texts
from velomart.llm.grams import WORDS, gram_hashes, mix, word_hashes
from velomart.operators.graph import connected_components
from velomart.session import checkpoint_root

SIMILARITY = 0.8
#: Share of the pairs at the threshold that must meet in a bucket.
RECALL = 0.999
#: Similarity from which unlike texts may meet in vain, and how often they may.
STRAY, STRAY_SHARE = 0.3, 0.02
#: Classes in one chunk of a bucket.
CHUNK = 128

_BAND_BITS = 56  # a bucket key is the band's number above, and a hash of the band's rows below
MOST_BANDS = 127


def band_shape(similarity: float, recall: float, stray: float = STRAY, share: float = STRAY_SHARE) -> tuple[int, int]:
    """(bands, rows): the fewest rows for which ``recall`` holds at ``similarity`` and ``share`` at ``stray``.

    Where that takes more bands than a bucket key can number, fewer rows keep the recall and let more texts meet in vain.
    """
    shape = None
    for rows in range(1, 33):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))) if similarity < 1 else 1
        if bands > MOST_BANDS:
            break
        shape = bands, rows
        if 1 - (1 - stray ** rows) ** bands <= share or bands > 100:
            break
    if shape is None:
        raise ValueError(f"a recall of {recall} at a similarity of {similarity} takes more than {MOST_BANDS} bands")
    return shape


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """The bucket keys of a set of n-grams: one for each band, none of them negative."""
    seeds = np.random.default_rng(bands * 64 + rows).integers(0, 1 << 32, (2, bands * rows, 1), dtype=np.uint32)
    factors, shifts = seeds[0] | np.uint32(1), seeds[1]
    short = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(bands * rows, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(least, (short[at:at + 1024] * factors + shifts).min(1), out=least)
    key = np.zeros(bands, np.uint64)
    for row in least.reshape(bands, rows).T:
        key = mix(key + row + np.uint64(1))
    return ((key >> np.uint64(64 - _BAND_BITS)) | (np.arange(bands, dtype=np.uint64) << np.uint64(_BAND_BITS))).astype(np.int64)


def similar_pairs(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For sets of sorted hashes, a matrix that says which pairs are at least so similar."""
    sizes = np.array([len(x) for x in sets])
    grams, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    again = np.append(False, grams[1:] == grams[:-1])
    shared = again | np.append(again[1:], False)
    column, owner = np.cumsum(~again[shared]) - 1, owner[shared]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 8192):
        low, high = np.searchsorted(column, (at, at + 8192))
        held = np.zeros((len(sets), min(8192, column[-1] + 1 - at)), np.float32)
        held[owner[low:high], column[low:high] - at] = 1
        common += held @ held.T
    return common >= similarity * (sizes[:, None] + sizes - common)


_LINKS = pa.schema([("key", pa.int64()), ("links", pa.int64()), ("hub", pa.int64())])


def _compare(cell: pa.Table, similarity: float) -> pa.Table:
    """For each class of two chunks: the documents it is similar to there, and the least class it hangs together with."""
    keys, chunk = cell["key"].to_numpy(), cell["chunk"].to_numpy()
    band = cell["bucket"][0].as_py() >> _BAND_BITS
    bands = cell["bands"].combine_chunks().flatten().to_numpy().reshape(len(keys), -1)
    like = similar_pairs([np.frombuffer(x.as_py(), np.uint64) for x in cell["grams"]], similarity)
    np.fill_diagonal(like, False)
    for earlier in bands.T[:band]:  # the pair counts there
        like &= earlier[:, None] != earlier
    if cell["a"][0] != cell["b"][0]:
        like &= chunk[:, None] != chunk
    some = like.any(1)
    links = like @ cell["copies"].to_numpy()
    like, keys = like[some][:, some], keys[some]
    hub = keys
    while len(hub):
        least = np.minimum(hub, np.where(like, hub, np.iinfo(np.int64).max).min(1))
        if (least == hub).all():
            break
        hub = least
    return pa.table([keys, links[some], hub], schema=_LINKS)


def similar_documents(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, words: int = WORDS,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its class and the number of documents similar to it.

    Returns (doc_id, class_id, n_links) for each row of ``docs``.  Two documents are
    linked when the Jaccard similarity of their sets of ``words``-grams is at least
    ``similarity``; documents that hang together through links share a class, named by
    its smallest doc_id; n_links counts the linked documents, copies included.  A text
    with fewer words counts as one n-gram.  A null text, or one without a word, is linked
    to nothing and names its own class.  Rows with a null or repeated id are documents of
    their own; a class of null ids only has a null name.  Further columns are ignored.
    """
    return document_classes(docs, similarity, recall, words, doc_id, text).select("doc_id", "class_id", "n_links")


def document_classes(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, words: int = WORDS,
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """What ``similar_documents`` returns, with the texts' hashes: ``key`` of the row, ``class_key`` of the one that names the class.

    The two ids and the two hashes are equal in one document of every class, which may be repeated.
    """
    checkpoint_root(docs.sparkSession)
    bands, rows = band_shape(similarity, recall)
    keyed = of_texts(docs).select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("key"), F.col(text).alias("text"))

    def sign(batches):
        for batch in batches:
            found = [gram_hashes(word_hashes(x.as_py() or ""), words) for x in batch["text"]]
            signed = [band_hashes(x, bands, rows) if len(x) else None for x in found]
            yield pa.record_batch([batch["doc_id"], batch["key"], pa.array(signed, pa.list_(pa.int64()))],
                                  names=["doc_id", "key", "bands"])

    def gram_sets(batches):
        for batch in batches:
            found = [np.unique(gram_hashes(word_hashes(x.as_py()), words)).tobytes() for x in batch["text"]]
            yield pa.record_batch([*batch.columns[:3], pa.array(found, pa.binary())], names=["key", "copies", "bands", "grams"])

    classes = keyed.mapInArrow(sign, "doc_id long, key long, bands array<long>").where("bands is not null") \
        .groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id"), F.first("bands").alias("bands")) \
        .checkpoint()

    placed = classes.select("key", F.explode("bands").alias("bucket"))
    buckets = placed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.min("key").alias("least"), F.bit_xor("key").alias("mixed"),
        F.bit_xor(F.xxhash64("key")).alias("remixed")).where("n > 1") \
        .groupBy("n", "least", "mixed", "remixed").agg(F.min("bucket").alias("bucket")).select("bucket", "n")
    members = placed.join(buckets, "bucket").checkpoint()

    asked = classes.join(members.select("key").distinct(), "key", "left_semi")
    sets = keyed.alias("t").join(asked.alias("c"), F.expr("t.key = c.key and t.doc_id <=> c.first_id")) \
        .select("c.key", "c.copies", "c.bands", "t.text") \
        .mapInArrow(gram_sets, "key long, copies long, bands array<long>, grams binary").dropDuplicates(["key"])

    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    cells = members.select("bucket", "key", F.pmod(F.xxhash64("key"), chunks).cast("int").alias("chunk"),
                           F.explode(F.sequence(F.lit(0), chunks - 1)).alias("other")) \
        .select("bucket", "key", "chunk", F.least("chunk", "other").alias("a"), F.greatest("chunk", "other").alias("b"))
    linked = cells.join(sets, "key").groupBy("bucket", "a", "b") \
        .applyInArrow(lambda cell: _compare(cell, similarity), "key long, links long, hub long").checkpoint()

    groups = connected_components(linked.select(F.col("key").alias("src"), F.col("hub").alias("dst")))
    joined = classes.select("key", "copies", "first_id") \
        .join(linked.groupBy("key").agg(F.sum("links").alias("links")), "key", "left") \
        .join(groups.withColumnRenamed("node", "key"), "key", "left") \
        .select("key", F.coalesce("component", "key").alias("component"), "first_id",
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    first = joined.groupBy("component").agg(F.min(F.struct(F.isnull("first_id"), "first_id", "key")).alias("first"))
    named = joined.select("component", "key", "n_links").join(first, "component") \
        .select("key", F.col("first.first_id").alias("class_id"), F.col("first.key").alias("class_key"), "n_links", F.lit(True).alias("classed"))
    return keyed.select("doc_id", "key").join(named, "key", "left").select(
        "doc_id", "key", F.when(F.col("classed"), F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"),
        F.coalesce("class_key", "key").alias("class_key"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
