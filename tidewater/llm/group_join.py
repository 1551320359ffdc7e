"""Documents whose word shingles overlap, found by a join of documents with groups of similar ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.fingerprints import bucket_count, shared_fingerprints
from tidewater.llm.storage import stored
from tidewater.llm.text_arrays import U64, Texts, mix, owned, shingle_hashes, slices
from tidewater.operators.components import connected_components

#: Documents with fewer shingles are compared by all of them when candidates are sought, others by a quarter.
SMALL = 100
BANDS, BAND_ROWS = 64, 6
GROUP, CHUNK = 64, 1024
#: About so many documents of a large family are compared with all of it.
PIVOTS = 64


def shingle_sets(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of so many words, in lower case for A-Z, and the text of each, in its order.

    A text with fewer words has its whole sequence as the only one; a text without words has none.
    """
    starts, ends, first = texts.spans()
    hashes = texts.hashes(starts, ends, lower=True)
    keys, owner, _ = shingle_hashes(hashes, first, words)
    counts = np.diff(first)
    for n in range(1, words):
        some = np.flatnonzero(counts == n)
        if len(some):
            total = np.zeros(len(some), U64)
            for k in range(n):
                total = mix(total + hashes[first[some] + k] + U64(n))
            keys, owner = np.concatenate((keys, total)), np.concatenate((owner, some))
    once = np.unique(owned(keys, owner), return_index=True)[1]
    once = once[np.argsort(owner[once], kind="stable")]
    return keys[once], owner[once]


def posted(words: int):
    """The shingles that candidates are sought by: a quarter, the same for all documents, or all of a small set."""

    def keys(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        found, owner = shingle_sets(texts, words)
        some = (found & U64(3) == 0) | (np.bincount(owner, minlength=len(texts)) < SMALL)[owner]
        return found[some], owner[some]

    return keys


def band_keys(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Min-hash bands of sets that start at ``first``; two sets share a band with the chance J ** BAND_ROWS."""
    seeds = np.random.default_rng(5).integers(1, 2**63, (BANDS, BAND_ROWS), dtype=np.uint64) | U64(1)
    out = np.zeros((len(first), BANDS), U64)
    for b in range(BANDS):
        for seed in seeds[b]:
            scrambled = keys * seed
            out[:, b] = mix(out[:, b] + np.minimum.reduceat(scrambled ^ (scrambled >> U64(32)), first) + U64(b))
    return out


def linked_components(sets: list[np.ndarray], ids: np.ndarray, known: np.ndarray, queries: np.ndarray, members: np.ndarray, percent: int) -> np.ndarray:
    """Smallest id that links lead to for each set, comparing ``queries`` with ``members``.

    Members are split into groups of similar sets, and a matrix holds which group has which shingle. A query's
    overlap with a group's shingles bounds its overlap with every member, so only groups that reach the
    threshold are opened; there, a matrix product counts all overlaps at once. Sets of equal ``known`` are
    connected already, and a query never asks a group that it is connected with as a whole.
    """
    sizes = np.array([len(s) for s in sets])
    names, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    first = np.concatenate(([0], np.cumsum(sizes)))
    _, at, inverse = np.unique(known, return_index=True, return_inverse=True)
    label = at[inverse]

    same_side = queries is members
    lowest = np.minimum.reduceat(tokens, first[:-1])
    members = members[np.lexsort((ids[members], lowest[members]))]
    groups = [members[k : k + GROUP] for k in range(0, len(members), GROUP)]
    for g, group in enumerate(groups):
        asking = np.concatenate(groups[g:]) if same_side else queries
        if (label[group] == label[group[0]]).all():
            asking = asking[label[asking] != label[group[0]]]
            if not len(asking):
                continue
        own = [tokens[first[i] : first[i + 1]] for i in group]
        union = np.unique(np.concatenate(own))
        column = np.full(len(names), -1, np.int32)
        column[union] = np.arange(len(union))
        has = np.concatenate(([0], np.cumsum(column[tokens] >= 0)))
        bound = has[first[asking + 1]] - has[first[asking]]
        asking = asking[100 * bound >= percent * sizes[asking]]
        inner = np.zeros((len(group), len(union)), np.float32)
        for r, t in enumerate(own):
            inner[r, column[t]] = 1
        step = max(16, (1 << 22) // len(union))
        for part in (asking[k : k + step] for k in range(0, len(asking), step)):
            rows = np.zeros((len(part), len(union)), np.float32)
            for r, i in enumerate(part):
                at = column[tokens[first[i] : first[i + 1]]]
                rows[r, at[at >= 0]] = 1
            both = np.rint(rows @ inner.T).astype(np.int64)
            linked = 100 * both >= percent * (sizes[part][:, None] + sizes[group][None, :] - both)
            # Components of the opened block: labels run back and forth over its links until they settle.
            left, right = np.arange(len(part)), np.full(len(group), len(part))
            while True:
                right = np.minimum(right, np.where(linked, left[:, None], len(part)).min(0))
                after = np.minimum(left, np.where(linked, right[None, :], len(part)).min(1))
                if (after == left).all():
                    break
                left = after
            nodes, heads = np.concatenate((part, group[right < len(part)])), part[np.concatenate((left, right[right < len(part)]))]
            apart = label[nodes] != label[heads]
            for i, j in zip(nodes[apart], heads[apart], strict=True):
                if label[i] != label[j]:
                    label[label == max(label[i], label[j])] = min(label[i], label[j])
    smallest = ids.copy()
    np.minimum.at(smallest, label, ids)
    return smallest[label]


def family_links(opened: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """``(doc_id, near)`` links that connect the documents of every family (``doc_id``, ``family``) as all their links would.

    A small family is compared in one task. A large one is dealt out in chunks, each with the family's pivots, which
    connects nearly all near copies of one text. Then only documents outside the family's largest component are compared with the
    rest of it, so the rows sent grow with the family, unless much of it lies outside that component.
    """
    buckets = bucket_count(opened)
    sizes = families.groupBy("family").agg(F.count(F.lit(1)).alias("n"))
    members = families.join(sizes, "family").withColumn("chunks", F.ceil(F.col("n") / CHUNK).cast("int"))
    is_pivot = F.pmod(F.xxhash64("doc_id", F.lit("pivot")), F.ceil(F.col("n") / PIVOTS)) == 0
    own = F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int")
    whole = F.col("chunks") == 1
    in_chunks = members.withColumn("side", F.explode(F.when(is_pivot, F.sequence(F.lit(0), F.col("chunks") - 1)).otherwise(F.array(own)))).select(
        "doc_id", "family", "side", F.col("doc_id").alias("known"),
        F.struct(F.when(whole, F.pmod(F.xxhash64("family"), F.lit(buckets))).otherwise(F.col("family")).alias("task"), whole.alias("whole"), F.col("side").alias("i"), F.col("side").alias("j")).alias("pair"),
    )

    def join_groups(rows: pa.Table) -> pa.Table:
        pair = rows.column("pair")[0].as_py()
        ids, known, family, side = (rows.column(c).to_numpy() for c in ("doc_id", "known", "family", "side"))
        order = np.lexsort((ids, family))
        shingles = rows.column("shingles")
        near = ids.copy()
        for part in np.split(order, np.flatnonzero(np.diff(family[order])) + 1):
            queries = members = np.arange(len(part))
            if pair["i"] != pair["j"]:
                queries, members = np.flatnonzero(side[part] == pair["i"]), np.flatnonzero(side[part] == pair["j"])
            if len(queries) and len(members):
                sets = [np.frombuffer(shingles[int(i)].as_py(), U64) for i in part]
                near[part] = linked_components(sets, ids[part], known[part], queries, members, percent)
        return pa.table({"doc_id": ids, "near": near, "whole": np.full(len(ids), pair["whole"])})

    def compared(dealt: DataFrame) -> DataFrame:
        rows = opened.select("doc_id", "shingles").join(dealt, "doc_id")
        return stored(rows.groupBy("pair").applyInArrow(join_groups, "doc_id long, near long, whole boolean"), "shingle-links")

    found = compared(in_chunks)
    large = members.where("chunks > 1").select("doc_id", "family")
    if large.isEmpty():
        return found.select("doc_id", "near")
    labels = connected_components(found.where("not whole"), "doc_id", "near").select(F.col("id").alias("doc_id"), F.col("label").alias("known"))
    large = large.join(labels, "doc_id", "left").withColumn("known", F.coalesce("known", "doc_id"))
    parts = large.groupBy("family", "known").agg(F.count(F.lit(1)).alias("n"))
    main = parts.groupBy("family").agg(F.max(F.struct("n", "known")).alias("main"), F.sum("n").alias("n")).where("n > main.n").select(
        "family", F.col("main.known").alias("main"), F.ceil((F.col("n") - F.col("main.n")) / CHUNK).cast("int").alias("outer"), F.ceil(F.col("main.n") / CHUNK).cast("int").alias("inner")
    )
    outside = F.col("known") != F.col("main")
    place = F.xxhash64("doc_id", F.lit("rest"))
    left_over = (
        large.join(main, "family")
        .withColumn("side", F.when(outside, F.pmod(place, F.col("outer"))).otherwise(F.col("outer") + F.pmod(place, F.col("inner"))).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.when(outside, F.col("outer") + F.col("inner")).otherwise(F.col("outer")) - 1)))
        .select(
            "doc_id", "family", "side", "known",
            F.struct(F.col("family").alias("task"), F.lit(False).alias("whole"), F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j")).alias("pair"),
        )
    )
    return found.unionByName(compared(left_over)).select("doc_id", "near")


def similar_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 4, percent: int = 85) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document.

    Two documents link when their sets of word shingles have at least ``percent`` per cent of their union in common;
    ``component_id`` is the smallest id that links lead to.
    Documents without words link with nothing. Ids are unique longs; of rows that share one, the largest set counts. Rows without an id are left out.

    1. Documents of equal sets are one class, led by its smallest id.
    2. A class can have a link only if other documents have enough of its shingles; others need no comparison.
    3. Of the rest, those that share a min-hash band form families (at 80 per cent or more, a pair is missed with a chance below 1 in 10 million; far lower thresholds miss some).
    4. Families are joined with their groups of similar documents (``family_links``, ``linked_components``).
    """
    named = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys, owner = shingle_sets(Texts(batch.column("text")), words)
            n = batch.num_rows
            size = np.bincount(owner, minlength=n)
            cuts = np.concatenate(([0], np.cumsum(size)))
            sums = []
            for part in (mix(keys), mix(keys ^ U64(0x5851F42D4C957F2D))):
                total = np.zeros(len(keys) + 1, U64)
                np.cumsum(part, out=total[1:])
                sums.append((total[cuts[1:]] - total[cuts[:-1]]).view(np.int64))
            quarter = np.bincount(owner[keys & U64(3) == 0], minlength=n)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (size, quarter, *sums))], ["doc_id", "n_shingles", "quarter", "a", "b"])

    sized = stored(named.mapInArrow(describe, "doc_id long, n_shingles long, quarter long, a long, b long"), "shingle-sets")
    sized = sized.groupBy("doc_id").agg(F.max(F.struct("n_shingles", "quarter", "a", "b")).alias("s")).select("doc_id", "s.*")
    same = ["n_shingles", "a", "b"]
    classes = sized.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("leader"), F.first("quarter").alias("quarter"))

    shared = shared_fingerprints(named, posted(words), bucket_count(documents)).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("all_shared"), F.count(F.when(F.col("key").bitwiseAND(F.lit(3)) == 0, 1)).alias("quarter_shared")
    )
    small = F.col("n_shingles") < F.lit(SMALL * percent // 100 - 1)
    alone = F.when(small, F.col("n_shingles") - F.col("all_shared")).otherwise(F.col("quarter") - F.col("quarter_shared"))
    candidates = (
        classes.join(shared, F.col("leader") == F.col("doc_id"))
        .where(100 * alone <= (100 - percent) * F.col("n_shingles"))
        .select("doc_id", "n_shingles")
    )

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys, owner = shingle_sets(Texts(batch.column("text")), words)
            first = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            full = np.flatnonzero(np.diff(first) == batch.column("n_shingles").to_numpy())
            if not len(full):
                continue
            bands = band_keys(keys, first[:-1][np.diff(first) > 0])
            bands = bands[np.searchsorted(np.flatnonzero(np.diff(first) > 0), full)]
            lists = pa.ListArray.from_arrays(np.arange(0, len(full) * BANDS + 1, BANDS, dtype=np.int32), pa.array(bands.ravel().view(np.int64)))
            chosen = batch.take(pa.array(full))
            yield pa.RecordBatch.from_arrays(
                [chosen.column("doc_id"), pa.array([keys[first[i] : first[i + 1]].tobytes() for i in full], pa.binary()), lists],
                ["doc_id", "shingles", "bands"],
            )

    opened = stored(
        named.join(candidates, "doc_id").mapInArrow(vectors, "doc_id long, shingles binary, bands array<long>"), "shingle-vectors"
    ).dropDuplicates(["doc_id"])
    bands = opened.select("doc_id", F.explode("bands").alias("band"))
    heads = bands.groupBy("band").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).where("head < last").select("band", "head")
    families = connected_components(bands.join(heads, "band").where("head < doc_id").select("doc_id", "head"), "doc_id", "head")
    families = families.select(F.col("id").alias("doc_id"), F.col("label").alias("family"))
    joined = connected_components(family_links(opened, families, percent), "doc_id", "near")
    classes = classes.join(joined.select(F.col("id").alias("leader"), "label"), "leader", "left")
    return sized.join(classes.drop("quarter"), same, "left").select("doc_id", "n_shingles", F.coalesce("label", "leader", "doc_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` without those that links lead to a smaller id from; columns unchanged. Rows without an id stay."""
    near = similar_documents(documents, doc_id, text, words, percent).where("component_id < doc_id").select(F.col("doc_id").alias("_near"))
    return documents.join(near, F.col(doc_id) == F.col("_near"), "left_anti")
