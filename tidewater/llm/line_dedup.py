"""Lines that many documents share stay in one of them.

A document's lines are reduced to 128-bit keys. The keys are dealt out by range and sorted by key, document and position,
so that each range streams past once and the first line of every document with a key is seen as it comes. The result is a
bitmap for every document that loses lines, never text; words of a bitmap without lost lines aren't sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import shuffle_width, stored

_SPACE = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_KEY = ["key", "more"]
_WORD = 64
_MOST_COMMON = 10_000


def _lines(text: str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _version() -> Column:
    """Tells rows apart that share an id but not their text."""
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("version")


def line_keys(documents: DataFrame, min_chars: int) -> DataFrame:
    """``(doc_id, version, line, key, more)`` for every line of ``min_chars`` characters or more, outer white space aside."""
    lines = documents.select("doc_id", _version(), F.posexplode(_lines("text")).alias("line", "content"))
    content = F.translate(F.btrim("content", F.lit(_SPACE)), _UPPER, _LOWER)
    return (
        lines.select("doc_id", "version", "line", content.alias("content"))
        .where(F.char_length("content") >= min_chars)
        .select("doc_id", "version", "line", F.xxhash64("content").alias("key"), F.xxhash64(F.lit(1), "content").alias("more"))
    )


def common_lines(keys: DataFrame, min_documents: int) -> DataFrame:
    """``(key, more, holder, documents)``: keys that ``min_documents`` or more have, and the greatest id among them.

    A key that a large part of all documents has spans several ranges; each sends one row for it.
    """
    by_range = keys.select(*_KEY, "doc_id", "line").repartitionByRange(shuffle_width(keys), *_KEY, "doc_id")
    in_document = Window.partitionBy(*_KEY, "doc_id").orderBy("line")
    first = by_range.withColumn("place", F.row_number().over(in_document)).where("place = 1")
    held = first.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("holder"))
    return held.where(F.col("documents") >= min_documents)


def _holders(keys: DataFrame, common: DataFrame) -> DataFrame:
    """``keys`` that are among ``common``, with their ``holder``.

    Keys with more than one line in ``_MOST_COMMON`` are at most that many; they are sent to every task, so that none gets
    all lines of such a key.
    """
    often = F.col("documents") > F.lit(keys.count()) / _MOST_COMMON
    most_common = F.broadcast(common.where(often))
    others = keys.join(most_common, _KEY, "left_anti").join(common.where(~often), _KEY)
    return keys.join(most_common, _KEY).unionByName(others)


def dropped_bitmaps(documents: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """``(doc_id, version, dropped)`` for documents that lose lines: bit ``i % 64`` of number ``i / 64`` tells of line ``i``.

    A line of ``min_chars`` characters or more that ``min_documents`` or more documents have, white space around it and
    the case of A-Z aside, is dropped everywhere but in the document with the greatest id, which keeps all its copies.
    """
    keys = stored(line_keys(documents, min_chars), "line-keys")
    elsewhere = F.col("doc_id").isNull() | (F.col("doc_id") < F.col("holder"))
    common = stored(common_lines(keys, min_documents), "common-lines")
    lost = _holders(keys, common).where(elsewhere & F.col("holder").isNotNull())
    bit = F.expr(f"shiftleft(1L, line % {_WORD})")
    words = lost.groupBy("doc_id", "version", F.expr(f"int(line div {_WORD})").alias("word")).agg(F.bit_or(bit).alias("bits"))
    sent = words.groupBy("doc_id", "version").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("words"))
    gap = "word.word - if(i = 0, 0, words[i - 1].word + 1)"
    return sent.select("doc_id", "version", F.expr(f"flatten(transform(words, (word, i) -> concat(array_repeat(0L, {gap}), array(word.bits))))").alias("dropped"))


def drop_common_lines(documents: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """``(doc_id, text, n_lines, n_dropped)`` for every row, its text without the lines that ``dropped_bitmaps`` names.

    ``documents`` needs ``doc_id`` and ``text``; other columns aren't used. A null or empty text is one empty line. Rows
    with one id count as one document, and rows without an id as one that comes before all others.
    """
    rows = documents.select("doc_id", "text", _version())
    found = dropped_bitmaps(documents, min_chars, min_documents).select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "dropped")
    joined = rows.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")), "left")
    lines = _lines("text")
    kept = F.filter(lines, lambda _, i: F.coalesce(F.getbit(F.get("dropped", F.floor(i / _WORD).cast("int")), i % _WORD), F.lit(0)) == 0)
    text = F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(kept, "\n"))
    n_dropped = F.coalesce(F.aggregate("dropped", F.lit(0), lambda n, bits: n + F.bit_count(bits)), F.lit(0))
    return joined.select("doc_id", text.alias("text"), F.size(lines).cast("long").alias("n_lines"), n_dropped.cast("long").alias("n_dropped"))
