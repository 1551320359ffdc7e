"""Mixing overlapping sources to target shares by a minimum-cost flow of words."""

from __future__ import annotations

from collections import deque
from collections.abc import Hashable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tidewater.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
#: Cells that a pattern's documents are dealt to by order.
CELLS = 1024


def share_out(sizes: dict[Hashable, int], weights: dict[Hashable, float], limit: int = MAX_REPEATS) -> dict[Hashable, float]:
    """Targets that share the sum of all sizes by weight, none above ``limit`` times its own size.

    What a source cannot take is shared among the others by weight, until none is above its limit.
    """
    targets, left, open_ = {}, float(sum(sizes.values())), set(sizes)
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * unit > limit * sizes[s]}
        if not full:
            return targets | {s: weights[s] * unit for s in open_}
        for s in full:
            targets[s] = float(limit * sizes[s])
            left -= targets[s]
        open_ -= full
    return targets


def route_words(patterns: Sequence[tuple[tuple, int]], quotas: dict[Hashable, int], limit: int = MAX_REPEATS) -> list[int]:
    """Words to take from each pattern so that sources fill their quotas at the least cost.

    A pattern is the set of sources that its documents belong to, with their words. A source may
    draw on every pattern it is part of. The k-th pass over a pattern costs more than the one before, so
    that fresh words go first and repetition spreads evenly. Successive cheapest augmenting paths
    from each source; a quota beyond reach stays open.
    """
    draws: dict[Hashable, dict[int, int]] = {s: {} for s in quotas}
    taken = [0] * len(patterns)
    reach: dict[Hashable, list[int]] = {s: [] for s in quotas}
    for p, (sources, size) in enumerate(patterns):
        for s in sources if size else ():
            reach[s].append(p)
    for start, quota in quotas.items():
        need = quota
        while need > 0:
            # The cheapest way from the source over patterns, and back over what others draw, to a free pass.
            came: dict = {("s", start): None}
            queue = deque([start])
            while queue:
                s = queue.popleft()
                for p in reach[s]:
                    if ("p", p) in came:
                        continue
                    came["p", p] = ("s", s)
                    for other, drawn in draws.items() if len(patterns[p][0]) > 1 else ():
                        if drawn.get(p, 0) > 0 and ("s", other) not in came:
                            came["s", other] = ("p", p)
                            queue.append(other)
            free = [(taken[p] // patterns[p][1], p) for kind, p in came if kind == "p" and taken[p] < limit * patterns[p][1]]
            if not free:
                break
            passes, end = min(free)
            step = min(need, (passes + 1) * patterns[end][1] - taken[end])
            node, path = ("p", end), []
            while node is not None:
                path.append(node)
                node = came[node]
            for a, b in zip(path[1:], path[2:], strict=False):  # what another source gives up
                if a[0] == "s" and b[0] == "p":
                    step = min(step, draws[a[1]][b[1]])
            for a, b in zip(path, path[1:], strict=False):
                if a[0] == "p":
                    draws[b[1]][a[1]] = draws[b[1]].get(a[1], 0) + step
                else:
                    draws[a[1]][b[1]] -= step
            taken[end] += step
            need -= step
    return taken


def fill_gaps(documents: DataFrame, gaps: dict[int, int], words: dict[int, int]) -> DataFrame:
    """``documents`` with a column ``extra``, true for those that fill their pattern's gap.

    Documents come in seeded random order and are passed over where they are larger than what is left of the gap, until no
    other fits. One more is taken if that comes closer. ``documents`` have ``pattern``, ``key``, ``order`` and ``size``;
    ``words`` is the size of each pattern. Documents are grouped into cells by order and size, and a cell is taken whole if it fits, or
    else its first document, so that only totals of cells reach the driver.
    """
    spark = documents.sparkSession
    chosen = documents.withColumn("extra", F.lit(False))
    gaps = {p: gap for p, gap in gaps.items() if gap > 0}
    left, open_, whole, turn = dict(words), set(gaps), set(), 0
    while open_:
        # One row per pattern is small enough to broadcast, so no pattern becomes a single task.
        # A gap is filled from a share of the documents about four times its size, whose cells are fine enough. Where
        # none of these fits, all documents are looked at.
        shares = {p: 1 if p in whole else max(1, left[p] // (4 * gaps[p])) for p in open_}
        limits = spark.createDataFrame([(p, gaps[p], shares[p]) for p in sorted(open_)], "pattern int, gap long, share long")
        order = F.col("order") if turn == 0 else F.xxhash64("order", "key.row", F.lit(turn))
        placed = chosen.join(F.broadcast(limits), "pattern", "left").withColumns(
            {"cell": F.pmod(order, F.col("share") * CELLS), "scale": F.floor(F.log2("size")).cast("int")}
        )
        fits = F.expr(f"not extra and size > 0 and size <= gap and cell < {CELLS}")
        first = F.min(F.struct("order", "key.row", "size")).alias("first")
        cells = placed.where(fits).groupBy("pattern", "cell", "scale").agg(F.sum("size").alias("words"), first).collect()
        scales: dict[tuple[int, int], int] = {}
        rows, gained = [], set()
        for c in sorted(cells, key=lambda c: (c.pattern, c.cell, -c.scale)):
            taken = c.words if c.words <= gaps[c.pattern] else c.first["size"]
            if taken > gaps[c.pattern]:
                continue
            if taken == c.words:
                scales[c.pattern, c.cell] = scales.get((c.pattern, c.cell), 0) | 1 << c.scale
            else:
                rows.append((c.first.row,))
            gaps[c.pattern] -= taken
            left[c.pattern] -= taken
            gained.add(c.pattern)
        if gained:
            full = spark.createDataFrame([(*at, bits) for at, bits in scales.items()], "pattern int, cell long, scales long")
            single = spark.createDataFrame(rows, "single long")
            placed = placed.join(full, ["pattern", "cell"], "left").join(single, F.col("key.row") == F.col("single"), "left")
            in_full = F.coalesce(fits & (F.getbit("scales", "scale") == 1), F.lit(False))
            chosen = stored(placed.select(*documents.columns, (F.col("extra") | in_full | F.col("single").isNotNull()).alias("extra")), "mix-choice")
        open_ = {p for p in open_ if gaps[p] and (p in gained or shares[p] > 1)}
        whole |= open_ - gained
        turn += 1
    if gaps := {p: gap for p, gap in gaps.items() if gap}:
        others = chosen.where("not extra and size > 0").groupBy("pattern").agg(F.min(F.struct("size", "order", "key.row")).alias("least")).collect()
        rows = [(r.least.row,) for r in others if r.pattern in gaps and r.least["size"] < 2 * gaps[r.pattern]]
        last = spark.createDataFrame(rows, "last long")
        chosen = chosen.join(F.broadcast(last), F.col("key.row") == F.col("last"), "left").withColumn("extra", F.col("extra") | F.col("last").isNotNull()).drop("last")
    return chosen


def mix_sources(
    documents: DataFrame, members: Column, weights: Sequence[float], doc_id: str = "doc_id", text: str = "text", seed: int = 11
) -> tuple[DataFrame, DataFrame]:
    """How many words of each document a mix takes, and each source's size and target.

    ``members`` is the array of sources a document belongs to (a missing source is one of its own). Sources in
    code point order, the missing one last, get ``weights`` in turn. The words of all documents are shared out;
    see ``share_out`` and ``route_words``. Within a pattern every document is taken equally often, and the rest of
    the pattern's words comes from documents in seeded random order, without those too long for what is left; see
    ``fill_gaps``. Only totals reach the driver: some thousands for each combination of sources that documents have.

    Returns ``(doc_id, size, sources, taken)`` with one row per input row, and ``(source, source_size, target)``. A
    document in several sources counts in the size of each. Empty texts have size 0 and are never taken.
    """
    row = F.struct(F.col(doc_id).alias("doc_id"), F.monotonically_increasing_id().alias("row"))
    sized = stored(
        documents.select(
            row.alias("key"),
            F.array_sort(F.array_distinct(F.transform(members, lambda x: x.cast("string")))).alias("sources"),
            F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        ),
        "document-sizes",
    ).withColumn("order", F.xxhash64("key.doc_id", F.lit(seed)))
    spark = documents.sparkSession
    patterns = [(tuple(r.sources), r.size) for r in sized.groupBy("sources").agg(F.sum("size").alias("size")).collect()]
    patterns.sort(key=lambda p: [(s is None, s or "") for s in p[0]])
    sizes: dict = {}
    for sources, size in patterns:
        for s in sources:
            sizes[s] = sizes.get(s, 0) + size
    ranked = sorted(sizes, key=lambda s: (s is None, s or ""))
    own = {s: weights[i % len(weights)] for i, s in enumerate(ranked)}
    words = sum(size for _, size in patterns)
    scale = words / max(1, sum(sizes.values()))
    targets = {s: t * scale for s, t in share_out(sizes, own).items()}
    taken = route_words(patterns, {s: round(t) for s, t in targets.items()})

    plan = spark.createDataFrame(
        [(i, list(sources), t // size if size else 0) for i, ((sources, size), t) in enumerate(zip(patterns, taken, strict=True))],
        "pattern int, sources array<string>, passes long",
    )
    gaps = {i: t % size if size else 0 for i, ((_, size), t) in enumerate(zip(patterns, taken, strict=True))}
    chosen = fill_gaps(sized.join(F.broadcast(plan), "sources"), gaps, {i: size for i, (_, size) in enumerate(patterns)})
    times = F.col("passes") + F.col("extra").cast("long")
    mixed = chosen.select("key.doc_id", "size", "sources", (F.col("size") * times).alias("taken"))
    table = spark.createDataFrame(
        [(s, sizes[s], float(targets[s])) for s in ranked],
        T.StructType([T.StructField("source", T.StringType()), T.StructField("source_size", T.LongType()), T.StructField("target", T.DoubleType())]),
    )
    return mixed, table


def take_mix(documents: DataFrame, members: Column, weights: Sequence[float], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` as the mix takes them: each row as often as its text is taken, columns unchanged. Ids are unique."""
    mixed, _ = mix_sources(documents, members, weights, doc_id, text)
    times = mixed.where("taken > 0").groupBy(F.col("doc_id").alias("_taken_id")).agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("_times"))
    joined = documents.join(times, F.col(doc_id).eqNullSafe(F.col("_taken_id")))
    return joined.withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*documents.columns)
