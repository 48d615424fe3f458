import collections
import hashlib
import random
import re
import zlib

from velomart.llm.fingerprints import PLACES, edited_likeness, fingerprints, likeness
from velomart.llm.infilling import SENTINELS, arrange, cut, infilling_digest, read, restore, whole, with_infilling
from velomart.llm.spellings import spelling_variants, variant_forms

DOCS = "doc_id long, text string, part string, word string"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", None) for i, t in texts], DOCS)


def _jaccard(a, b):
    a, b = collections.Counter(a.split()), collections.Counter(b.split())
    return sum((a & b).values()) / sum((a | b).values())


def test_fingerprints_agree_as_often_as_weights_do(spark):
    rng = random.Random(1)
    pairs = []
    for i in range(300):
        words = [f"w{i}x{rng.randrange(40)}" for _ in range(rng.choice((5, 60, 400)))]
        changed = [f"v{i}x{rng.randrange(40)}" if rng.random() < i / 300 else w for w in words]
        pairs.append((i, " ".join(words), " ".join(changed)))
    table = spark.createDataFrame(pairs, "i int, a string, b string")
    one = fingerprints(table.select("i", "a"), "a").withColumnRenamed("fingerprint", "one")
    other = fingerprints(table.select("i", "b"), "b").withColumnRenamed("fingerprint", "other")
    found = {r.i: r.near for r in one.join(other, "i").select("i", likeness("one", "other").alias("near")).collect()}
    misses = [found[i] - _jaccard(a, b) for i, a, b in pairs]
    assert abs(sum(misses)) / len(misses) < 0.02
    assert sum(m * m for m in misses) / len(misses) < 0.25 / PLACES


def _edited(texts):
    """Edited text of every document, by descending id."""
    order = sorted(texts, reverse=True)
    out = {}
    for (i, text), (_, following) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        out[i] = text[:len(text) - half] + following[:half]
    return out


def test_edited_texts_come_from_the_next_document(spark):
    rng = random.Random(2)
    texts = [(i * i - 50, "".join(rng.choices("ab é😀", k=rng.randrange(40)))) for i in range(150)]
    rows = edited_likeness(_docs(spark, texts)).collect()
    assert {r.doc_id: r.edited_sha256 for r in rows} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in _edited(texts).items()}
    assert len(rows) == 150 and all(len(r.fingerprint) == 4 * PLACES and 0 <= r.near_next <= 1 for r in rows)


def test_fingerprints_of_odd_documents(spark):
    long = " ".join(f"w{i % 5000}" for i in range(300_000))
    rows = edited_likeness(_docs(spark, [(None, None), (None, "a b"), (3, ""), (3, "..."), (3, "same text"), (3, "same text"), (9, long)])).collect()
    assert len(rows) == 7 and [r.n_chars for r in rows if r.doc_id == 9] == [len(long)]
    assert len({r.fingerprint for r in rows if r.n_chars in (0, 3) and r.fingerprint != rows[-1].fingerprint}) <= 2
    assert len({r.fingerprint for r in rows if r.n_chars == 9}) == 1
    assert edited_likeness(_docs(spark, [])).count() == 0
    alone = edited_likeness(_docs(spark, [(1, "only one")])).first()
    assert alone.near_next == 1 and alone.edited_sha256 == hashlib.sha256(b"onlyonly").hexdigest()


def test_pieces_are_cut_and_restored():
    rng = random.Random(3)
    for _ in range(2000):
        text = "".join(rng.choices(["<", "P", "S", "M", ">", "é", "😀"], k=rng.randrange(9)))
        a, b = sorted(rng.choices(range(len(text) + 1), k=2))
        before, after = cut(whole(text), a)
        assert (read(before), read(after)) == (text[:a], text[a:])
        if not any(s in text for s in SENTINELS):
            psm, spm = (read(arrange(text, form, a, b)) for form in ("psm", "spm"))
            assert psm == f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}" and spm == f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
            assert read(restore(psm, "psm")) == read(restore(spm, "spm")) == text


def test_infilling_draws_and_restores_every_document(spark):
    texts = [(i, f"text {i} " * (i % 7)) for i in range(400)] + [(500, None), (501, "has <S> inside"), (None, "é" * 3_000_000)]
    rows = infilling_digest(_docs(spark, texts)).collect()
    made = {r.doc_id: r for r in with_infilling(_docs(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for r, (i, text) in zip(sorted(rows, key=lambda r: (r.doc_id is None, r.doc_id)), texts):
        text, output = text or "", made[i].infilling.text
        assert (r.n, r.restored_sha256) == (len(text), hashlib.sha256(text.encode()).hexdigest())
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest() and (r.form == "plain") == (output == text) == (r.prefix_chars is None)
        drawn = hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
        if r.form != "plain":
            assert r.prefix_chars == min(int(drawn[:8], 16) % (r.n + 1), int(drawn[8:16], 16) % (r.n + 1))
    shares = collections.Counter(r.form for r in rows if r.n)
    assert 0.1 < shares["spm"] / (shares["spm"] + shares["psm"]) < 0.3 and made[501].infilling.form == made[500].infilling.form == "plain"
    assert infilling_digest(_docs(spark, [])).count() == 0


def _is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _brute_forms(counts):
    near = {w: [v for v in counts if _is_near(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * n else None
    rows = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return rows


def test_variants_equal_brute_force(spark):
    rng = random.Random(4)
    counts = {"".join(rng.choices("abé", k=rng.randrange(5, 9))): rng.choice((3, 5, 6, 10, 12, 25, 60, 200)) for _ in range(500)}
    found = variant_forms(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {tuple(r) for r in found.collect()} == _brute_forms(counts)


def test_words_are_counted_with_their_lost_letters(spark):
    rng = random.Random(5)
    stock = ["Straße", "ÉCOLE", "school", "schoöl", "night×day", "abcd", "planet", "planets"]
    texts = [(i, ", ".join(rng.choices(stock, k=60)) + "1planet_") for i in range(80)] + [(None, None), (None, "planet " * 200_000), (7, "")]
    counts = collections.Counter()
    for i, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c < "\x80" else c for c in run)
            drawn = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            at = drawn % len(run)
            counts[run[:at] + run[at + 1:] if drawn % 97 == 0 else run] += 1
    found = spelling_variants(_docs(spark, texts))
    assert {tuple(r) for r in found.collect()} == _brute_forms({w: n for w, n in counts.items() if len(w) >= 5 and n >= 3})
    assert spelling_variants(_docs(spark, [])).count() == 0
