"""Quality rules for documents: repetition inside a text, and lines that a source repeats across documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.llm.text_arrays import (
    Texts,
    mix,
    owned,
    prefix_hashes,
    range_hashes,
    repeated,
    running,
    shingle_hashes,
    slices,
)

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_SCHEMA = f"doc_id long, host string, {MEASURES}, text_key long, lines array<struct<line:long,words:int>>"


def measure_texts(texts: Texts) -> dict[str, np.ndarray]:
    """Per text: words, code points in them, symbols, repeated lines, words in repeated runs of three, and its lines.

    A line counts when it has a word. ``lines`` has the distinct normalised lines: case and the
    white space between words do not matter.
    """
    data, n = texts.data, len(texts)
    starts, ends, first = texts.spans()
    n_words = np.diff(first)
    chars = running((data & 0xC0) != 0x80)
    in_words = np.concatenate(([0], np.cumsum(chars[ends] - chars[starts])))
    symbols = running(SYMBOLS[data])

    runs, owner, at = shingle_hashes(texts.hashes(starts, ends, lower=False), first, 3)
    twice = at[repeated(owned(runs, owner))[0]]
    covered = np.zeros(len(starts), bool)
    for k in range(3):
        covered[twice + k] = True
    repeat_words = running(covered)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate((texts.starts, breaks + 1)))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - (data[line_ends - 1] == 10) if len(line_ends) else line_ends
    word_from, word_to = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    has_word = word_to > word_from
    line_starts, line_ends, word_from, word_to = (x[has_word] for x in (line_starts, line_ends, word_from, word_to))
    line_owner = np.searchsorted(texts.ends, line_starts, "right")
    exact = owned(texts.hashes(line_starts, line_ends, lower=False), line_owner)
    dup_lines = np.bincount(line_owner[repeated(exact)[1]], minlength=n)
    sequence = prefix_hashes(texts.hashes(starts, ends, lower=True))
    normal = mix(range_hashes(sequence, word_from, word_to))
    again = repeated(owned(normal, line_owner))[1]
    _, group = np.unique(owned(normal, line_owner), return_inverse=True)
    words_in = np.bincount(group, word_to - word_from)[group].astype(np.int32) if len(group) else group
    return {
        "n_words": n_words,
        "word_chars": in_words[first[1:]] - in_words[first[:-1]],
        "n_symbols": symbols[texts.ends] - symbols[texts.starts],
        "n_dup_lines": dup_lines.astype(np.int64),
        "n_repeat_words": repeat_words[first[1:]] - repeat_words[first[:-1]],
        "text_key": mix(range_hashes(sequence, first[:-1], first[1:])).view(np.int64),
        "line_owner": line_owner[~again],
        "line": normal[~again].view(np.int64),
        "words": words_in[~again],
    }


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        m = measure_texts(Texts(batch.column("text")))
        offsets = np.searchsorted(m["line_owner"], np.arange(batch.num_rows + 1)).astype(np.int32)
        items = pa.StructArray.from_arrays([pa.array(m["line"]), pa.array(m["words"].astype(np.int32))], ["line", "words"])
        names = [x.split()[0] for x in MEASURES.split(", ")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("host"), *(pa.array(m[k]) for k in names), pa.array(m["text_key"]), pa.ListArray.from_arrays(offsets, items)],
            ["doc_id", "host", *names, "text_key", "lines"],
        )


def judge_documents(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    host: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_line_percent: int = 10,
    min_line_documents: int = 10,
    max_line_documents: int = 1000,
    min_left_percent: int = 30,
) -> DataFrame:
    """Measures of every document, and whether it is kept.

    A document fails the base rules with fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` of its words in three-word runs that it repeats. Of the others, the
    lines that stand in more than ``max_line_percent`` of the host's different texts (and in more
    than ``min_line_documents``), or in more than ``max_line_documents`` however large the host is,
    are taken away as the host's furniture; a document that keeps
    fewer than ``min_left_percent`` of its words is rejected. Copies of a text count once, so that
    copying a good document does not condemn it. Null texts are empty and fail; documents
    without a host form one host. One row per input row.
    """
    named = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(host).cast("string").alias("host"), F.col(text).alias("text"))
    measured = stored(named.mapInArrow(_measure, _SCHEMA), "document-measures").withColumn("host", F.coalesce("host", F.lit("")))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    texts = measured.groupBy("host", "text_key").agg(F.first("lines").alias("lines"))
    sizes = texts.groupBy("host").agg(F.count(F.lit(1)).alias("n_texts"))
    common = (
        texts.select("host", F.explode("lines.line").alias("line"))
        .groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > min(min_line_documents, max_line_documents))
        .join(sizes, "host")
        .where((100 * F.col("n") > max_line_percent * F.col("n_texts")) | (F.col("n") > max_line_documents))
        .select("host", "line")
    )
    # A text's furniture is the same for all its copies, so it is summed per text.
    taken = (
        texts.select("host", "text_key", F.inline("lines"))
        .join(common, ["host", "line"])
        .groupBy("host", "text_key")
        .agg(F.sum("words").alias("removed"))
    )
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    return measured.join(taken, ["host", "text_key"], "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (100 * left >= min_left_percent * F.col("n_words"))).alias("kept"),
        left.alias("n_words_left"),
    )
