import datetime as dt
import hashlib
import os
import random
import struct

import corpus_pipeline
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from velomart.llm import queries
from velomart.llm.bpe import ByteBpe, decode_ids, encoding_digest, with_token_ids
from velomart.llm.language import language_report
from velomart.llm.mixing import mix_sources
from velomart.llm.revisits import resolve_revisits


def test_encoding_equals_the_tokenizers_library_on_random_text(spark):
    path = queries.tokenizer_path()
    library, coder, rng = Tokenizer.from_file(path), ByteBpe(open(path, encoding="utf-8").read()), random.Random(1)
    pool = [*map(chr, range(0x250)), "<|endoftext|>", "  ", "　", "漢", "😀", "é", "​", "١", "'s", "'ll"]
    texts = ["".join(rng.choices(pool, k=rng.randrange(12))) for _ in range(3000)] + ["word " * 50000]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert coder.encode(text) == struct.pack(f"<{len(ids)}I", *ids)
        assert coder.decode(coder.encode(text)) == library.decode(ids, skip_special_tokens=False)
    row = encoding_digest(spark.createDataFrame([(None, None)], "doc_id long, text string"), path).first()
    assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (0, *[hashlib.sha256(b"").hexdigest()] * 2)


def test_mixing_fills_targets_up_to_the_limit(spark):
    docs = [(i, "w " * (1 + i % 9), "big" if i % 10 else "small", "x") for i in range(2000)] + [(None, None, None, "x"), (9999, "", None, "x")]
    found = mix_sources(spark.createDataFrame(docs, "doc_id long, text string, source string, size string"), seed=3)
    assert found.count() == len(docs)
    rows = {r.source: r for r in found.groupBy("source").agg(
        F.first("source_size").alias("own"), F.first("target").alias("target"),
        F.sum(F.col("size") * F.col("repeats")).alias("taken"), F.max("repeats").alias("most")).collect()}
    total = rows["big"].own + rows["small"].own
    assert rows["small"].target == 2 * rows["small"].own == rows["small"].taken
    assert abs(rows["big"].target - (1.5 * total - 2 * rows["small"].own)) < 1e-6 and abs(rows["big"].taken - rows["big"].target) <= 9
    assert rows[None].target == 0 and max(r.most for r in rows.values()) <= 2
    again = mix_sources(spark.createDataFrame(docs[::-1], found.select("doc_id", "text", "source", "size").schema.simpleString()[7:-1]
                                              .replace("size:bigint", "size:string")), seed=3)
    key = ["doc_id", "repeats"]
    assert found.select(key).exceptAll(again.select(key)).count() == 0


def test_revisits_resolve_to_the_latest_earlier_response(spark):
    def at(hour):
        return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)

    captures = spark.createDataFrame([
        (1, "http://www.a.com/x/", at(0), 200, {"ETag": '"1"', "Content-Type": "text/html", "Date": "old"}, "x"),
        (2, "https://a.com/x#top", at(30), 304, {"etag": 'W/"1"', "Date": "new", "Content-Type": "none"}, "x"),
        (3, "https://a.com/x", at(30.2), 200, {"ETag": '"2"'}, "x"),
        (4, "https://a.com/x", at(30.3), 304, {"ETag": '"1"', "etag": '"2"'}, "x"),
        (5, "https://a.com/x", at(30.4), 304, {"ETag": '"2"'}, "x"),
        (6, "https://a.com/x", at(50), 304, None, "x"), (7, "https://b.com", at(1), 304, {}, "x"),
        (8, None, at(1), 304, {}, "x"), (9, "https://a.com/x", None, 304, {}, "x"), (10, "https://a.com/x", at(2), 500, {}, "x"),
        (11, "https://b.com", at(1), 200, {}, "x"),
    ], "capture_id long, url string, captured_at timestamp, status int, headers map<string,string>, _slice string")
    found = {r.capture_id: r for r in resolve_revisits(captures).collect()}
    assert {i: (r.outcome, r.response_id) for i, r in found.items()} == {
        2: ("resolved", 1), 4: ("validators differ", None), 5: ("resolved", 3), 6: ("no validator", None),
        7: ("no earlier response", None), 8: ("no earlier response", None), 9: ("no earlier response", None)}
    assert found[2].headers == {"content-type": "text/html", "date": "new", "etag": 'W/"1"'}


def test_held_out_documents_are_told_right(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    found = language_report(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()


def test_pipeline_runs_on_odd_documents(spark, odd):
    made = corpus_pipeline.run(spark, odd)
    assert made.where("not round_trip").count() == 0 and made.where("n_tokens > 0").count() > 500


def test_near_duplicates_are_told_by_id_and_text(spark):
    one, other, third = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    docs = [(7, one), (7, other), (7, other), (8, one), (None, one), (None, third), (None, third)]
    rows = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in docs], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, rows, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, third), (7, one), (7, other)]


def test_stages_take_an_empty_corpus(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd).count() == 0


def test_packed_ids_decode_again(spark):
    path = queries.tokenizer_path()
    coded = with_token_ids(spark.createDataFrame([("a <|endoftext|> é",), (None,)], "text string"), path)
    assert [r.back for r in decode_ids(coded.drop("decoded"), path, text="back").collect()] == ["a <|endoftext|> é", ""]
