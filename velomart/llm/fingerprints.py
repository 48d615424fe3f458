"""Document fingerprints whose agreement tells how alike two texts are.

A text is a set of words, each weighing as often as it occurs.  For every place of the
fingerprint each word draws a sample from two gamma variates and a shift, all hashed from
the word alone, and the word with the least sample is noted together with the step of its
weight.  Two texts agree in a place with the probability of their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones.

Everything is built-in column functions.  Samples are combined where the words are read,
so only the places of a text are ever shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Places of a fingerprint; the likeness of two has a standard error of at most 0.09.
PLACES = 32
#: Hexadecimal digits of each place.
DIGITS = 4
#: A word whose sample exceeds this number over the words of its text is not the least one, but for one place in a million, which stays 0.
REACH = 14.0

#: ASCII characters that separate words: all but letters and digits.
SEPARATORS = r"[\x00-/:-@\[-`{-\x7F]+"


def _words(text: str | Column) -> Column:
    return F.sort_array(F.split(F.lower(text), SEPARATORS))


def _runs(words: Column) -> Column:
    """Sorted words with equal ones joined to a run such as ``"the the "``."""
    return F.regexp_extract_all(F.concat(F.array_join(words, " "), F.lit(" ")), F.lit(r"([^ ]++ )\1*+"), F.lit(0))


def _part(bits: Column, first: int, count: int) -> Column:
    """``count`` bits of a hash as a number between 0 and 1, both excluded."""
    return (F.shiftrightunsigned(bits, first).bitwiseAND(F.lit((1 << count) - 1)) + 0.5) / float(1 << count)


def fingerprints(texts: DataFrame, text: str = "text") -> DataFrame:
    """``texts`` with ``fingerprint`` in place of the text, once for each set of equal rows.

    Equal texts have equal fingerprints.  Texts without a word, null and empty ones
    included, have one of their own in common.  Rows that agree in all other columns are
    taken for parts of one text, so give each text a key.  Further columns may have any
    name that does not begin with ``_cws``.
    """
    keys = [c for c in texts.columns if c != text]
    # The words pass through a row of their own; else they would be sorted again for each of them.
    sorted_words = texts.select(*keys, F.inline(F.array(F.struct(_words(text).alias("_cws_words"))))).select(
        *keys, F.inline(F.array(F.struct(F.size("_cws_words").alias("_cws_total"), _runs(F.col("_cws_words")).alias("_cws_runs")))))
    run = F.col("_cws_run")
    word = F.substring_index(run, " ", 1)
    times = F.coalesce(F.octet_length(run) / (F.octet_length(word) + 1), F.lit(1.0))
    weighted = sorted_words.select(*keys, "_cws_total", F.explode_outer("_cws_runs").alias("_cws_run")).select(
        *keys, "_cws_total", times.alias("_cws_times"), F.xxhash64(word).alias("_cws_word"))
    bits = F.col("_cws_bits")
    drawn = weighted.select("*", F.posexplode(F.array(*(F.xxhash64("_cws_word", F.lit(i)) for i in range(PLACES)))).alias("_cws_place", "_cws_bits"))

    # Two gamma variates, rate = -ln(rates) and size = -ln(sizes), and a shift.  A sample is at least (1 - sizes) * rates / times.
    rates, shift, sizes = _part(bits, 0, 11) * _part(bits, 11, 11), _part(bits, 22, 10), _part(bits, 32, 16) * _part(bits, 48, 16)
    hopeful = drawn.where((1 - sizes) * rates * F.col("_cws_total") <= REACH * F.col("_cws_times"))
    rate = -F.ln(rates)
    step = F.floor(F.ln("_cws_times") / rate + shift)
    sample = F.ln(-F.ln(sizes)) - rate * (step - shift + 1)  # its logarithm, above -60 and below 4
    name = (F.col("_cws_word").bitwiseAND(F.lit(0xFFFF)) + step * 40503).bitwiseAND(F.lit(0xFFFF))
    # The least sample and its name in one number, which Spark keeps in place while it aggregates.
    least = F.min(F.shiftleft(F.floor(sample * float(1 << 40)), 16).bitwiseOR(name))
    places = hopeful.groupBy(*keys, "_cws_place").agg(least.bitwiseAND(F.lit(0xFFFF)).alias("_cws_name"))
    found = places.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("_cws_place", "_cws_name"))).alias("_cws_names"))
    digits = F.transform(F.sequence(F.lit(0), F.lit(PLACES - 1)), lambda i: F.lpad(
        F.lower(F.hex(F.coalesce(F.try_element_at("_cws_names", i), F.lit(0)))), DIGITS, "0"))
    return found.select(*keys, F.array_join(digits, "").alias("fingerprint"))


def likeness(one: str | Column, other: str | Column) -> Column:
    """The share of places in which two fingerprints agree, an estimate of the texts' similarity."""
    def agrees(place: int) -> Column:
        at = place * DIGITS + 1
        return (F.substring(one, at, DIGITS) == F.substring(other, at, DIGITS)).cast("int")

    return reduce(lambda a, b: a + b, map(agrees, range(PLACES))) / float(PLACES)


def in_id_order(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """``doc_id`` and ``text`` of all documents from the highest id down, cut into ``part`` (a range of ids) and ``place`` within it.

    The first document after each part also closes that part as a row of its own, marked
    ``guest``, so that every document and the one after it lie in one part; after the
    last document comes the first.  Null ids come last and null texts are empty.  Only the
    ids at which parts end reach Spark's driver, ``parts`` at most (default: four for each
    shuffle partition).
    """
    parts = parts or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("_key"), "doc_id",
                        F.coalesce("text", F.lit("")).alias("text"))
    found = keyed.agg(F.percentile_approx("_key", [i / parts for i in range(1, parts + 1)], 100 * parts), F.max("_key")).first()
    ends = F.array(*map(F.lit, sorted({*(found[0] or []), found[1]} - {None}))).cast("array<bigint>")
    own = F.size(F.filter(ends, lambda end: end < F.col("_key")))
    after = F.when(F.array_contains(ends, F.col("_key")), F.array(own, (own + 1) % F.size(ends)))
    dealt = keyed.select("*", F.posexplode(F.coalesce(after, F.array(own))).alias("_copy", "part"))
    order = Window.partitionBy("part").orderBy("_copy", F.desc("_key"), "text")
    return dealt.repartition(parts, "part").select("part", F.row_number().over(order).alias("place"), (F.col("_copy") == 1).alias("guest"), "doc_id", "text")


def edited_likeness(docs: DataFrame) -> DataFrame:
    """How far fingerprints tell each document from an edited text and from the next document.

    Documents are taken by descending id.  The edited text has its second half (rounded
    down) replaced by as much of the next document's beginning.  Repeated rows each have
    a row; of documents that share an id, the one with the smaller text comes first.
    """
    in_part = Window.partitionBy("part").orderBy("place")
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("_next", F.lit(1), half))
    pairs = in_id_order(docs).withColumn("_next", F.coalesce(F.lead("text").over(in_part), F.lit(""))).withColumn("_edited", edited)
    texts = pairs.select("part", "place", "guest", "doc_id", size.cast("long").alias("n_chars"), F.sha2("_edited", 256).alias("edited_sha256"),
                         F.posexplode(F.array("text", "_edited")).alias("version", "text"))
    in_turn = Window.partitionBy("part").orderBy("place", "version")
    marked = fingerprints(texts).withColumn("edited_fingerprint", F.lead("fingerprint", 1).over(in_turn)) \
        .withColumn("_next", F.lead("fingerprint", 2).over(in_turn)).where("version = 0 and not guest")
    return marked.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                         likeness("fingerprint", "edited_fingerprint").alias("near_edited"), likeness("fingerprint", "_next").alias("near_next"))
