"""Keyed upserts on plain DataFrames, with standard MERGE semantics.

``MERGE target USING source ON target.key = source.key
  WHEN MATCHED THEN UPDATE SET <every non-key source column>
  WHEN NOT MATCHED THEN INSERT``

1. The update is unconditional: a source null or an older row still overwrites.
2. Target rows missing from the source stay; nothing is ever deleted.
3. Target-only columns keep their value on update and are null on insert; a source-only
   column is an error.
4. Null keys never match, so such source rows are inserted every time.
5. Duplicate source keys are all inserted when unmatched, and make the merge ambiguous
   (an error) when matched, unless ``on_duplicate`` says how to resolve it: ``"latest"``
   updates from one source row per key, ``"replace"`` replaces that key's target rows by its
   batch rows (so loading the same batch twice gives what loading it once gave).
6. Duplicate target keys are all updated.

The plan touches the (large) target only through joins whose build side is the (small)
batch: the update half is ``target LEFT JOIN batch`` and the insert half is
``batch LEFT ANTI JOIN (target keys LEFT SEMI batch keys)``. So when the batch is small,
AQE broadcasts it and the target is scanned, never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_S = "__src_"
_MATCHED = "__matched"


class MergeConflictError(ValueError):
    """Several batch rows match one target key, so the merge is ambiguous."""


def align_to_target(source: DataFrame, target: DataFrame) -> DataFrame:
    """Cast the batch's own columns to the target's types; a batch-only column is an error.

    Target-only columns are not added here, so they can never be overwritten with null.
    """
    types = {f.name: f.dataType for f in target.schema}
    extra = [c for c in source.columns if c not in types]
    if extra:
        raise ValueError(f"batch columns missing from the target: {extra}")
    return source.select(
        *[
            F.col(c) if source.schema[c].dataType == types[c] else F.col(c).cast(types[c]).alias(c)
            for c in source.columns
        ]
    )


def matched_source_duplicates(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """``(key, source_rows)``: batch keys held by two or more batch rows that also exist in
    the target. Any such key makes a MERGE ambiguous. Counting is a partial aggregate, so a hot
    key costs one row per task before the shuffle.
    """
    repeated = (
        source.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("source_rows"))
        .where(F.col("source_rows") > 1)
    )
    return repeated.join(target.select(key), key, "left_semi")


def latest_per_key(source: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """One batch row per key: the greatest by ``order_by`` (nulls lowest), then by value."""
    order: list[Column] = []
    for c in (c for c in order_by if c in source.columns):
        order += [F.col(c).isNotNull().alias(f"_has_{c}"), F.col(c).alias(f"_by_{c}")]
    payload = [c for c in source.columns if c != key]
    best = F.max(F.struct(*order, *[F.col(c) for c in payload])).alias("_best")
    return source.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in payload])


def changed_keys(target: DataFrame, source: DataFrame, key: str, whole_groups: bool) -> DataFrame:
    """``(key, held)``: the batch's keys for which ``target`` doesn't already hold the same rows, and whether it holds any.

    With ``whole_groups`` a key may own several rows, which are compared together. Otherwise only keys
    with one row on both sides count as the same, since repeats need the merge's own rules. Rows
    are compared by count and two 64-bit hash sums, added for the batch and subtracted for the target, so
    only these are shuffled and a hot key costs one row per task. A null key always counts as changed.
    """
    source = align_to_target(source, target)
    values = [*source.columns, *[F.isnull(c) for c in source.columns]]

    def hashes(rows: DataFrame, in_batch: bool) -> DataFrame:
        found = [F.xxhash64(*more, *values).cast("decimal(20,0)") for more in ([], [F.lit(1)])]
        one, other = found if in_batch else [-h for h in found]
        return rows.select(key, F.lit(in_batch).alias("_in_batch"), one.alias("_one"), other.alias("_other"))

    sides = hashes(source, True).unionByName(hashes(target, False)).groupBy(key).agg(
        F.count_if("_in_batch").alias("_rows"), F.count_if(~F.col("_in_batch")).alias("_held"), F.sum("_one").alias("_one"), F.sum("_other").alias("_other")
    )
    same = F.col(key).isNotNull() & (F.col("_rows") == F.col("_held")) & (F.col("_one") == 0) & (F.col("_other") == 0)
    if not whole_groups:
        same &= F.col("_rows") == 1
    return sides.where((F.col("_rows") > 0) & ~same).select(key, (F.col("_held") > 0).alias("held"))


def rows_with_keys(rows: DataFrame, keys: DataFrame, key: str, others: bool = False) -> DataFrame:
    """The rows whose key is in ``keys``, which has each key once, or is null; with ``others`` all the rest."""
    listed = rows.join(keys.select(key, F.lit(True).alias("_listed")), key, "left")
    wanted = F.col("_listed").isNotNull() | F.col(key).isNull()
    return listed.where(~wanted if others else wanted).select(*rows.columns)


def changed_rows(target: DataFrame, source: DataFrame, key: str, whole_groups: bool) -> DataFrame:
    """Batch rows without those of keys for which ``target`` already holds the same rows (see :func:`changed_keys`)."""
    return rows_with_keys(align_to_target(source, target), changed_keys(target, source, key, whole_groups), key)


def key_changes(target: DataFrame | None, changed: DataFrame, key: str = "id") -> DataFrame:
    """``(key, change)`` for each key of ``changed_rows``: ``insert`` for keys that ``target`` lacks, else ``update``."""
    keys = changed.select(key).distinct()
    if target is None:
        return keys.withColumn("change", F.lit("insert"))
    known = _matched_keys(target, keys, key).distinct().withColumn("_known", F.lit(True))
    return keys.join(known, key, "left").select(key, F.when(F.col("_known"), "update").otherwise("insert").alias("change"))


def _matched_keys(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Target keys that occur in the batch (the build side of the semi-join is the batch)."""
    return target.select(key).join(source.select(key), key, "left_semi")


def merge_update_matched(target: DataFrame, source: DataFrame, key: str = "id") -> DataFrame:
    """Target rows whose key is in the batch take every non-key batch value (nulls included).

    ``source`` must hold at most one row per matched key (see :func:`merge_upsert`).
    """
    source = align_to_target(source, target)
    updates = [c for c in source.columns if c != key]
    if not updates:
        return target
    renamed = source.select(
        F.col(key).alias(_S + key), *[F.col(c).alias(_S + c) for c in updates], F.lit(True).alias(_MATCHED)
    )
    joined = target.join(renamed, target[key] == renamed[_S + key], "left")
    return joined.select(
        *[
            F.when(F.col(_MATCHED), F.col(_S + c)).otherwise(target[c]).alias(c) if c in updates else target[c]
            for c in target.columns
        ]
    )


def merge_insert_unmatched(target: DataFrame, source: DataFrame, key: str = "id") -> DataFrame:
    """Batch rows whose key is not in the target (null keys always), with null target-only columns."""
    source = align_to_target(source, target)
    return source.join(_matched_keys(target, source, key), key, "left_anti")


def merge_upsert(
    target: DataFrame | None,
    source: DataFrame,
    key: str = "id",
    on_duplicate: str = "error",
    order_by: list[str] | None = None,
) -> DataFrame:
    """Apply ``source`` to ``target`` by ``key``: update matches, insert the rest, keep the others.

    ``target=None`` (no table yet) returns the batch itself, which creates the table. A batch
    that holds only the key column inserts its new keys and updates nothing.

    ``on_duplicate``: ``"error"`` raises :class:`MergeConflictError` before anything is
    computed when a matched key repeats in the batch; ``"latest"`` updates matched keys from
    the batch row that is greatest by ``order_by`` (unmatched repeats are still all inserted);
    ``"replace"`` removes the target rows of such keys and inserts all their batch rows, and
    merges every other key as usual.
    """
    if target is None:
        return source
    source = align_to_target(source, target)
    if on_duplicate == "replace":
        repeated = source.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key)
        single = source.join(repeated, key, "left_anti")
        kept = target.join(repeated, key, "left_anti").select(*target.columns)
        updated = merge_update_matched(kept, single, key)
        inserted = source.join(_matched_keys(target, single, key), key, "left_anti")
        return updated.unionByName(inserted, allowMissingColumns=True).select(*target.columns)
    if on_duplicate == "error":
        if matched_source_duplicates(target, source, key).limit(1).count():
            raise MergeConflictError(f"several batch rows match one target row on {key!r}")
        for_update = source
    elif on_duplicate == "latest":
        for_update = latest_per_key(source.where(F.col(key).isNotNull()), key, order_by or [])
    else:
        raise ValueError(f"unknown on_duplicate {on_duplicate!r}")
    updated = merge_update_matched(target, for_update, key)
    inserted = source.join(_matched_keys(target, source, key), key, "left_anti")
    return updated.unionByName(inserted, allowMissingColumns=True).select(*target.columns)


def replace_groups(target: DataFrame | None, batch: DataFrame, key: str = "id") -> DataFrame:
    """Replace, for every key in the batch, all of its target rows by the batch's rows.

    Suits item-level facts, where one checkout id owns several rows: the result holds target
    rows whose key is not in the batch plus every batch row, so loading the batch again changes
    nothing. Keys compare null-safely, so even a null-key group is replaced, not doubled.
    """
    if target is None:
        return batch
    batch = align_to_target(batch, target)
    keys = batch.select(F.col(key).alias(_S + key))
    kept = target.join(keys, target[key].eqNullSafe(keys[_S + key]), "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True).select(*target.columns)
