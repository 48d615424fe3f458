"""Grouping the spelling variants of a corpus's words by their permuterm rotations.

A word is closed with a mark and turned until each of its letters stands last once.  Words
that differ by one replaced letter then agree in all but the last letter of one rotation,
and a word that lacks a letter agrees with what stands before it.  So all words one edit
apart meet in groups that share a rotation up to its last letter.  A group holds one word
for each letter of the alphabet at most, however large the corpus is, and is scanned
without pairing its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velomart.session import checkpoint_root

#: Letters that make up words.
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Shortest word and fewest occurrences that count.
MIN_LETTERS, MIN_TIMES = 5, 3
#: A form occurs at least so many times as often as its variant.
FORM_FACTOR = 2
#: Closes a word in its rotations; no letter.
MARK = "$"


def words(docs: DataFrame) -> DataFrame:
    """Every word of every text in turn as ``doc_id`` and ``word``, with A to Z in lower case; null texts have none."""
    found = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(found).alias("word"))


def with_misspellings(found: DataFrame, every: int = 97) -> DataFrame:
    """``found`` (doc_id, word) with a letter missing wherever ``every`` divides the CRC of document and word."""
    drawn = F.crc32(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "word"))
    at = (drawn % F.char_length("word")).cast("int")
    short = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.char_length("word")))
    return found.select("doc_id", F.when(drawn % every == 0, short).otherwise(F.col("word")).alias("word"))


def vocabulary(found: DataFrame, min_letters: int = MIN_LETTERS, min_times: int = MIN_TIMES) -> DataFrame:
    """The distinct words of ``found`` that are long and frequent enough, with ``n``, how often each occurs."""
    return found.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_times)


def _rotations(word: Column) -> Column:
    """(shared, lacks, first) for every rotation of a word.

    With each letter last, ``shared`` is what stands before it; ``first`` tells whether the
    letter differs from the one before it in the word, as taking out either of two equal
    neighbours gives the same word.  With ``lacks``, ``shared`` is the whole rotation.
    """
    size = F.char_length(word)

    def turned(after: Column, before: Column) -> Column:
        """Mark and letters from place ``after`` (from 1) on, then those before place ``before``."""
        return F.concat(F.substring(word, after, size), F.lit(MARK), F.substring(word, F.lit(1), before - 1))

    with_last = F.transform(F.sequence(F.lit(1), size), lambda i: F.struct(
        turned(i + 1, i).alias("shared"), F.lit(False).alias("lacks"),
        ((i == 1) | (F.substring(word, i, F.lit(1)) != F.substring(word, i - 1, F.lit(1)))).alias("first")))
    whole = F.transform(F.sequence(F.lit(1), size + 1), lambda i: F.struct(
        turned(i, i).alias("shared"), F.lit(True).alias("lacks"), F.lit(False).alias("first")))
    return F.concat(with_last, whole)


def neighbours(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``n_near`` (how many words are one edit away) and ``best``, the most frequent of them, for words that have any.

    ``vocabulary`` has distinct words and their ``n``.  An edit inserts, deletes or replaces
    one letter.  Of equally frequent neighbours the smallest in code-point order is the best.
    """
    turned = vocabulary.select("word", "n", F.inline(_rotations(F.col("word"))))
    group = Window.partitionBy("shared")
    ranked = group.orderBy(F.desc("n"), "word")
    one = F.struct((-F.col("n")).alias("less"), "word")
    others = turned.withColumn("_rank", F.row_number().over(ranked)).withColumn("_all", F.count("*").over(group)).where("_all > 1") \
        .withColumn("_best", F.min(one).over(group)).withColumn("_second", F.min(F.when(F.col("_rank") == 2, one)).over(group)) \
        .withColumn("_lacking", F.count_if("lacks").over(group)).withColumn("_firsts", F.count_if("first").over(group))
    near = F.when(F.col("lacks"), F.col("_firsts")).otherwise(F.col("_all") - F.col("_lacking") - 1 + F.when(F.col("first"), F.col("_lacking")).otherwise(0))
    return others.select("word", near.alias("near"), F.when(F.col("_rank") == 1, F.col("_second")).otherwise(F.col("_best")).alias("best")) \
        .groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def variant_forms(vocabulary: DataFrame, factor: int = FORM_FACTOR) -> DataFrame:
    """The form and root of every word of ``vocabulary`` (distinct ``word`` with its ``n``).

    A word's form is its most frequent neighbour, if that occurs at least ``factor`` times
    (2 or more) as often.  The root is reached by following forms to the last one.  As
    counts double on the way, the paths are short, and each step here halves them.
    """
    checkpoint_root(vocabulary.sparkSession)
    joined = vocabulary.join(neighbours(vocabulary), "word", "left")
    form_n = -F.col("best.less")
    fits = form_n >= factor * F.col("n")
    forms = joined.select("word", F.when(fits, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                          F.when(fits, form_n).alias("form_n")).checkpoint()
    steps = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        jumped = steps.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")).checkpoint()
        steps = jumped.select("word", "root")
        if jumped.where("_moved").isEmpty():
            break
    return forms.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The spelling variants among the words of all documents, in which some letters have been lost.

    Texts may be null, empty or long, and ids null or repeated: a document is only read for its words.
    """
    return variant_forms(vocabulary(with_misspellings(words(docs))))
