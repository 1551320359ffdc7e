"""Spelling variants: words one typing error apart, grouped under the commonest spelling.

A pair of words that differ by one character is found through exact joins. The longer word gives two disjoint chunks, its
halves; the edit leaves one of them whole. The other word gives its positional grams of the same sizes. A chunk can only
meet a gram at its own position or one before it, so only these grams are sent. What meets is then verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters after lower-casing A-Z.
LETTERS = r"[a-zÀ-ÿ]+"


def letter_runs(documents: DataFrame) -> DataFrame:
    """``(doc_id, word)`` for every run of Latin letters, repeats included, with A-Z in lower case. Null texts have none."""
    runs = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(LETTERS), 0)
    return documents.select("doc_id", F.explode(runs).alias("word"))


def with_typing_errors(runs: DataFrame, one_in: int) -> DataFrame:
    """The same words, of which about one in ``one_in`` lacks a character, chosen by id and word; a missing id reads as empty.

    Such known errors tell how many variants a grouping finds.
    """
    chance = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), "word").cast("binary"))
    at = (F.col("chance") % F.char_length("word")).cast("int")
    damaged = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.char_length("word")))
    return runs.withColumn("chance", chance).select("doc_id", F.when(F.col("chance") % one_in == 0, damaged).otherwise(F.col("word")).alias("word"))


def count_words(runs: DataFrame, min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """``(word, n)`` for words of ``min_chars`` characters or more that occur ``min_count`` times or more."""
    long_enough = runs.where(F.char_length("word") >= min_chars)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _piece(chars: Column, half: int, content: Column) -> Column:
    return F.struct(chars.alias("chars"), F.lit(half).alias("half"), content.alias("content"))


def near_pairs(words: DataFrame) -> DataFrame:
    """``(word, n, other, other_n)``, once for each pair of ``words`` that one inserted, deleted or replaced character tells apart.

    ``word`` is the longer one, or the later one of equal length. Words need two characters or more.
    """
    size = F.char_length("word")
    half = F.floor(size / 2).cast("int")
    chunks = F.array(
        _piece(size, 0, F.substring("word", F.lit(1), half)),
        _piece(size, 1, F.substring("word", half + 1, size)),
    )
    grams = []
    for longer in (0, 1):  # by how much the word that gives the chunks is longer
        chars = size + longer
        first = F.floor(chars / 2).cast("int")
        grams += [_piece(chars, 0, F.substring("word", F.lit(1), first)), _piece(chars, 1, F.substring("word", first + 1 - longer, size))]
    left = words.select("word", "n", F.inline(chunks))
    right = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.inline(F.array(*grams)))
    # An edit between the halves, as in a doubled letter, can leave both whole; the first one counts then.
    first_half = F.substring("word", F.lit(1), F.floor(F.col("chars") / 2).cast("int"))
    once = (F.col("half") == 0) | ~F.startswith("other", first_half)
    ordered = (F.char_length("other") < F.col("chars")) | (F.col("other") < F.col("word"))
    near = F.levenshtein("word", "other", 1) == 1
    joined = left.join(right, ["chars", "half", "content"]).where(ordered & once & near)
    return joined.select("word", "n", "other", "other_n")


def follow_forms(words: DataFrame) -> DataFrame:
    """``words`` (``word``, ``form``) with ``root``, the last word that the forms lead to; the word itself without a form.

    Forms must not lead in circles. Every round doubles the steps taken.
    """
    steps = stored(words.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return words.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for ``words`` (``word``, unique and not null, and ``n``).

    A word's form is the commonest word one edit away (of equals the first in code point order), if it occurs ``times``
    times as often or more; ``times`` is 2 or more.
    """
    words = stored(words.select("word", "n"), "words")
    pairs = near_pairs(words)
    near = lambda word, other, n: F.struct(F.col(word).alias("word"), F.struct((-F.col(n)).alias("less"), F.col(other).alias("form")).alias("near"))
    both = pairs.select(F.inline(F.array(near("word", "other", "other_n"), near("other", "word", "n"))))
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("near"))
    found = words.join(best, "word", "left")
    commoner = -F.col("near.less") >= times * F.col("n")
    formed = stored(
        found.select(
            "word", F.when(commoner, F.col("near.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(commoner, -F.col("near.less")).alias("form_n"),
        ),
        "variants",
    )
    return follow_forms(formed).select("word", "form", "root", "n", "n_near", "form_n")
