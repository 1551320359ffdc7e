"""Exact removal of repeated texts by merging sorted runs of text digests in a tree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
_KEY = ["digest", "n_bytes", "check"]


def normalised_text(text: str = "text") -> Column:
    """The text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, " ")


def text_identity(df: DataFrame, text: str) -> DataFrame:
    """``df`` with the normalised text's SHA-256, length and a second, unrelated hash.

    Two texts count as equal only if all three agree.
    """
    return (
        df.withColumn("_norm", normalised_text(text))
        .withColumn("digest", F.unhex(F.sha2("_norm", 256)))
        .withColumn("n_bytes", F.octet_length("_norm"))
        .withColumn("check", F.xxhash64("_norm"))
        .drop("_norm")
    )


def merge_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows with one row for each node and text: the first, which has the smallest id, with the number of documents of all."""
    held = None  # the last text, which may go on in the next batch
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if held is None else pa.concat_batches([held, batch])
        begins = np.ones(rows.num_rows, bool)
        if rows.num_rows > 1:
            same = [pc.equal(rows.column(c)[1:], rows.column(c)[:-1]).to_numpy(zero_copy_only=False) for c in ("node", *_KEY)]
            begins[1:] = ~np.logical_and.reduce(same)
        first = np.flatnonzero(begins)
        sizes = np.add.reduceat(rows.column("group_size").to_numpy(), first)
        columns = [pa.array(sizes, pa.int64()) if c == "group_size" else rows.column(c).take(pa.array(first)) for c in rows.schema.names]
        merged = pa.RecordBatch.from_arrays(columns, schema=rows.schema)
        held = merged[-1:]
        yield merged[:-1]
    if held is not None:
        yield held


def merge_runs(runs: DataFrame, nodes: int, fan_in: int = 16) -> DataFrame:
    """One row per text from the rows of ``nodes`` nodes: its smallest id and its number of documents.

    ``runs`` has ``node`` (from 0), the identity of a text, ``keep_id`` and ``group_size``; a node's rows lie in one partition.
    Each node sorts its rows into a run without repeats. Then nodes exchange parts of their runs in rounds, each with at most
    ``fan_in - 1`` partners that are ever further away: a node gets the same range of digests from all of them and merges these
    sorted parts into its next run. After as many rounds as the logarithm of ``nodes``, every node has one range of digests,
    complete and in order. A text with any number of copies is never more than ``fan_in`` rows for a node after the first sort,
    which may spill to disk.
    """
    rounds = next(r for r in range(nodes + 1) if fan_in**r >= nodes)
    radix = next(r for r in range(2, fan_in + 1) if r**rounds >= nodes)
    size = radix**rounds
    kind = runs.schema["keep_id"].dataType.simpleString()
    runs = runs.select("node", *_KEY, "keep_id", "group_size")
    digest_range = F.floor(F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long") * size / 2**32).cast("long")
    for k in range(rounds + 1):
        if k:
            place = radix ** (k - 1)
            own, wanted = (F.floor(n / place).cast("long") % radix for n in (F.col("node"), digest_range))
            runs = runs.withColumn("node", (F.col("node") + (wanted - own) * place).cast("int")).repartitionById(size, F.col("node"))
        in_order = runs.sortWithinPartitions("node", *_KEY, F.asc_nulls_last("keep_id"))
        runs = in_order.mapInArrow(merge_equal, f"node int, digest binary, n_bytes int, check long, keep_id {kind}, group_size long")
    return runs


def repeated_texts(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document, the one that stays among those of equal text.

    Texts are equal when they agree after every run of white space became one space; null is an
    empty text. The smallest id stays; a missing id only if the text has no other. Rows that
    repeat both id and text are one document, though ``group_size`` counts each of them. Returns
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``; nothing for no rows.
    """
    marked = stored(
        text_identity(documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text").select("doc_id", *_KEY),
        "text-digests",
    )
    runs = marked.select(
        *_KEY, F.spark_partition_id().alias("node"), F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    groups = merge_runs(runs, marked.rdd.getNumPartitions()).where("group_size > 1").drop("node")
    joined = marked.distinct().join(groups, _KEY, "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_repeated_texts(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one row for each distinct text, all columns unchanged."""
    found = stored(repeated_texts(documents, doc_id, text).where("group_size > 1"), "repeated-texts")
    copies = found.where("not kept").select(F.col("doc_id").alias("_copy"), F.unhex("text_sha256").alias("_digest"))
    digest = F.unhex(F.sha2(normalised_text(text), 256))
    left = documents.join(copies, F.col(doc_id).eqNullSafe(F.col("_copy")) & (digest == F.col("_digest")), "left_anti")
    # Rows that repeat id and text cannot be told apart by those; only their group is too large for its ids.
    ids = found.groupBy("text_sha256").agg(F.count(F.lit(1)).alias("ids"), F.first("group_size").alias("rows"))
    doubled = found.where("kept").join(ids.where("rows > ids"), "text_sha256").select(
        F.col("doc_id").alias("_copy"), F.unhex("text_sha256").alias("_digest")
    )
    if doubled.isEmpty():
        return left
    same = F.col(doc_id).eqNullSafe(F.col("_copy")) & (digest == F.col("_digest"))
    once = documents.join(doubled, same, "left_semi").withColumn("_digest", digest).dropDuplicates([doc_id, "_digest"])
    return left.join(doubled, same, "left_anti").unionByName(once.drop("_digest"))
