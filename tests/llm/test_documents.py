"""Corpus operators against plain versions, on small made-up documents with odd ones among them."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.plain import components, equal_texts, measures, shingles, without_earlier_passages
from tidewater.llm.digest_merge import drop_repeated_texts, merge_equal, merge_runs, repeated_texts, text_identity
from tidewater.llm.group_join import keep_one_of_each, similar_documents
from tidewater.llm.line_rules import judge_documents
from tidewater.llm.passage_dedup import remove_earlier_passages
from tidewater.llm.sequence_packing import Packer, Piece, pack_documents
from tidewater.llm.source_mixing import fill_gaps, mix_sources, route_words, share_out, take_mix


def made_up_documents(seed: int = 3) -> list[tuple[int, str | None]]:
    """Random prose with shared passages, near and exact copies, and odd texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeéßn") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = prose(25)
    texts: list[str | None] = [prose(rng.randint(1, 120)) for _ in range(40)]
    texts += [f"{prose(30)} {passage}\n{prose(20)}" for _ in range(8)]
    base = prose(90).split(" ")
    for _ in range(25):
        near = list(base)
        for _ in range(rng.randint(0, 4)):
            near[rng.randrange(len(near))] = rng.choice(words)
        texts.append(" ".join(near))
    texts += [texts[3], texts[3].replace(" ", "\t\n"), texts[3].upper(), None, "", "", " \n\t", "a", "A b", "a b c", "ab " * 400, "ab " * 300 + "x", "🙂" * 30, "x" + "🙂" * 30]
    texts += ["line one here\nline one here\n\nline two", "|".join("#$%&" * 9)]
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    return made_up_documents()


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts with further columns whose names the operators also use inside."""
    frame = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    return frame.select("*", F.concat(F.lit("s"), F.pmod("doc_id", F.lit(3))).alias("source"), F.lit(1).alias("digest"), F.lit("x").alias("keys")).cache()


def test_equal_texts(documents, texts):
    got = {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in repeated_texts(documents).collect()}
    assert got == equal_texts(texts)
    kept = drop_repeated_texts(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({v[0] for v in equal_texts(texts).values()})


def test_repeated_rows_and_missing_ids_keep_one_row(spark):
    rows = [(1, "same"), (1, "same"), (2, "same"), (None, "other"), (None, "other"), (5, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(((r.doc_id, r.text) for r in drop_repeated_texts(frame).collect()), key=str) == [(1, "same"), (5, None), (None, "other")]


@pytest.mark.parametrize("size", [1, 2, 5, 100])
def test_texts_go_on_across_batches(size):
    fields = [("node", pa.int32()), ("digest", pa.binary()), ("n_bytes", pa.int32()), ("check", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64())]
    schema = pa.schema([pa.field(name, kind, nullable=name == "keep_id") for name, kind in fields])
    texts = [b"a"] * 7 + [b"b"] + [b"c"] * 3
    rows = pa.RecordBatch.from_pylist([{"node": 0, "digest": d, "n_bytes": 1, "check": 2, "keep_id": k, "group_size": 2} for k, d in enumerate(texts)], schema)
    merged = [r for batch in merge_equal(rows[k : k + size] for k in range(0, len(texts), size)) for r in batch.to_pylist()]
    assert [(r["digest"], r["keep_id"], r["group_size"]) for r in merged] == [(b"a", 0, 14), (b"b", 7, 2), (b"c", 8, 6)]


@pytest.mark.parametrize("nodes, fan_in", [(1, 16), (7, 2), (20, 3), (20, 16)])
def test_sorted_runs_merge_in_rounds(spark, nodes, fan_in):
    """A third of the rows has one text, which every node holds; some ids are missing."""
    text = F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") * 7 % 501).cast("string"))
    keep_id = F.when(F.col("id") % 10 != 1, 5000 - F.col("id"))
    rows = spark.range(3000, numPartitions=nodes).select(text.alias("text"), F.spark_partition_id().alias("node"), keep_id.alias("keep_id"))
    runs = text_identity(rows, "text").withColumn("group_size", F.lit(1).cast("long")).drop("text")
    merged = merge_runs(runs, nodes, fan_in).withColumn("part", F.spark_partition_id()).collect()
    plain = runs.groupBy("digest").agg(F.min("keep_id"), F.count("*")).collect()
    assert sorted((r.digest, r.keep_id, r.group_size) for r in merged) == sorted(map(tuple, plain))
    assert [r.digest for r in sorted(merged, key=lambda r: r.node)] == sorted(r.digest for r in plain)
    assert len({r.part for r in merged}) >= nodes / 2


@pytest.mark.parametrize("common", [0, 3, 1000])
def test_earlier_passages(documents, texts, common):
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_earlier_passages(documents, common=common).collect()}
    assert got == without_earlier_passages(texts)


def test_a_set_phrase_fills_no_single_task(spark, monkeypatch):
    """Random texts that share a phrase, but no string of 50 bytes; a few also repeat each other's end."""
    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(n))
    end = prose(12)
    rows = [(i, f"{prose(20)} in the United States of America {prose(20)}" + f" {end}" * (i % 100 == 7)) for i in range(3000)]
    largest = []
    frame = type(spark.range(1).groupBy("id"))
    apply = frame.applyInArrow

    def counted(self, work, schema):
        if "begin" in schema:
            largest.append(self.agg(F.sum(F.when(F.expr("done is null"), 0).otherwise(F.octet_length("docs") / 8)).alias("n")).agg(F.max("n")).first()[0])
        return apply(self, work, schema)

    monkeypatch.setattr(frame, "applyInArrow", counted)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_earlier_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(8), common=500).collect()}
    assert got == without_earlier_passages(rows)
    assert largest[0] < 300


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80), (2, 60)])
def test_similar_documents(documents, texts, words, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents, words=words, percent=percent).collect()}
    assert got == components(texts, words, percent)


def rows_compared(monkeypatch, spark) -> list[int]:
    """Fills up with the number of rows that each comparison of shingle sets gets."""
    seen: list[int] = []
    frame = type(spark.range(1).groupBy("id"))
    apply = frame.applyInArrow

    def counted(self, work, schema):
        if "near" in schema:
            seen.append(self.agg(F.count(F.lit(1)).alias("n")).agg(F.sum("n")).first()[0] or 0)
        return apply(self, work, schema)

    monkeypatch.setattr(frame, "applyInArrow", counted)
    return seen


@pytest.mark.parametrize("copies", [5000, 20000])
def test_rows_grow_with_a_family_of_near_copies(spark, monkeypatch, copies):
    base = [f"w{k}" for k in range(50)]
    rows = [(i, " ".join([*base, f"end{i}"])) for i in range(copies)]
    seen = rows_compared(monkeypatch, spark)
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(8))
    assert [(r.component_id, r["count"]) for r in got.groupBy("component_id").count().collect()] == [(0, copies)]
    assert sum(seen) < 1.3 * copies


def test_large_families_of_several_components(spark, monkeypatch):
    """Chunks of a few documents, so that small families take the way of large ones."""
    monkeypatch.setattr("tidewater.llm.group_join.CHUNK", 20)
    monkeypatch.setattr("tidewater.llm.group_join.PIVOTS", 3)
    rng = random.Random(6)
    base = [f"w{k}" for k in range(80)]
    rows = []
    for i in range(400):
        words = base[: 80 - 12 * (i % 3)] + [f"g{i % 3}x{k}" for k in range(12 * (i % 3))]
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(60)}"
        rows.append((i, " ".join(words)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), percent=80).collect()}
    assert got == components(rows, 4, 80)
    assert len({c for _, c in got.values()}) > 3


def test_one_of_each_group_stays(documents, texts):
    kept = keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({v[1] for v in components(texts, 5, 80).values()})


def test_measures_and_verdicts(documents, texts):
    rows = {r.doc_id: r for r in judge_documents(documents).collect()}
    for i, text in texts:
        n = measures(text)
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == n
        assert r.base_failed == (n[0] < 50 or 100 * n[4] > 50 * n[0])
        assert not (r.base_failed and r.kept)


def test_documents_of_common_lines_are_rejected(spark):
    common = "\n".join(f"this is line {k} of the furniture that every page of the host has" for k in range(6))
    rows = [(i, "h", common + f"\nonly this one is new {i}") for i in range(40)]
    rows += [(100 + i, "h", " ".join(f"w{i}x{k}" for k in range(80)) + "\nthis is line 1 of the furniture that every page of the host has") for i in range(40)]
    rows += [(200 + i, None, " ".join(f"same{k}" for k in range(80))) for i in range(40)]
    got = {r.doc_id: r.kept for r in judge_documents(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert not any(got[i] for i in range(40)) and all(got[100 + i] for i in range(40)) and all(got[200 + i] for i in range(40))


def test_common_lines_do_not_hide_in_a_large_source(spark):
    common = "\n".join(f"this is line {k} of the furniture that many pages of the host have" for k in range(6))
    own = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(60)), lambda k: F.concat_ws("x", F.lit("w"), "id", k)), " ")
    text = F.when(F.col("id") < 1100, F.concat(F.lit(common + "\nonly this is new "), "id")).otherwise(own)
    rows = judge_documents(spark.range(12_000).select(F.col("id").alias("doc_id"), F.lit("h").alias("source"), text.alias("text")))
    assert rows.where("kept = (doc_id < 1100)").isEmpty()


def test_mix_comes_near_its_targets(documents):
    mixed, table = mix_sources(documents, F.array("source"), (5, 2, 1))
    again, _ = mix_sources(documents, F.array("source"), (5, 2, 1))
    rows = [(r.doc_id, r.size, r.sources[0], r.taken) for r in mixed.collect()]
    assert sorted(rows) == sorted((r.doc_id, r.size, r.sources[0], r.taken) for r in again.collect())
    assert len(rows) == documents.count() and all(t <= 3 * s for _, s, _, t in rows)
    for r in table.collect():
        assert abs(sum(t for _, _, s, t in rows if s == r.source) - r.target) <= 0.03 * r.target
    times = {i: t // s if s else 0 for i, s, _, t in rows}
    taken = {r.doc_id: r["count"] for r in take_mix(documents, F.array("source"), (5, 2, 1)).groupBy("doc_id").count().collect()}
    assert taken == {i: t for i, t in times.items() if t}


def test_one_very_long_document_does_not_spoil_the_mix(spark):
    for seed in range(4):
        rows = [(i, "ab"[i % 2], "w " * (20 + i % 37)) for i in range(1000)] + [(-1, "a", "w " * 9000)]
        frame = spark.createDataFrame(rows, "doc_id long, source string, text string")
        mixed, table = mix_sources(frame, F.array("source"), (1, 2), seed=seed)
        taken = {r.source: r.taken for r in mixed.groupBy(F.col("sources")[0].alias("source")).agg(F.sum("taken").alias("taken")).collect()}
        assert all(abs(taken[r.source] - r.target) <= 20 for r in table.collect())


@pytest.mark.parametrize("orders", [1, 3001])
def test_gaps_are_filled_until_nothing_fits(spark, monkeypatch, orders):
    monkeypatch.setattr("tidewater.llm.source_mixing.CELLS", 64)
    rows = [(0, (None, i), i * 7919 % orders, i % 90 + 5) for i in range(3000)]
    frame = spark.createDataFrame(rows, "pattern int, key struct<doc_id:long,row:long>, order long, size long")
    got = fill_gaps(frame, {0: 20_000}, {0: sum(r[3] for r in rows)}).collect()
    smallest = min(r["size"] for r in got if not r.extra)
    assert len(got) == 3000 and 2 * abs(sum(r["size"] for r in got if r.extra) - 20_000) <= smallest


def test_overlapping_sources_share_their_documents():
    # b can only draw on what it shares with a, so a takes its words from its own documents.
    assert route_words([(("a",), 100), (("a", "b"), 50)], {"a": 100, "b": 50}) == [100, 50]
    # a comes first and finds fresh words anywhere; b then pushes a's draw back to a's own documents.
    assert sum(route_words([(("a", "b"), 100), (("a",), 100)], {"a": 150, "b": 50})) == 200
    assert route_words([(("a", "b"), 10), (("a",), 10)], {"a": 30, "b": 30}) == [30, 30]
    assert share_out({"a": 10, "b": 90}, {"a": 9, "b": 1}) == {"a": 30.0, "b": 70.0}
    assert share_out({}, {}) == {}


def test_packing_round_trip(spark, documents, texts):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = [(-1, "a" + " " * 1_100_000 + "b"), (-2, "\n" * 1_100_000), (-3, "one <|endoftext|>\n\n<|endoftext|><|endoftext")]
    texts = texts + odd
    documents = documents.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts}
    rows = pack_documents(documents, tokens=256, segments=8).collect()
    got: dict[int, list[int]] = {i: [] for i in want}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(got[r.doc_id]) and r.doc_tokens == len(want[r.doc_id])
        got[r.doc_id] += [int.from_bytes(r.ids[k : k + 4], "little") for k in range(0, len(r.ids), 4)]
    assert got == want
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256


def test_packer_keeps_all_limits():
    import numpy as np

    rng = random.Random(1)
    packer = Packer(tokens=100, segments=5, loss=60, pool_size=32)
    sequences = []
    for i in range(300):
        sequences += packer.add(Piece(i, 0, 0, np.zeros(rng.randint(1, 150), np.uint32), rng.choice((0, 150, 40))))
    sequences += packer.finish()
    for s in sequences[:-8]:
        assert sum(len(p.ids) for p in s) <= 100 and len(s) <= 5 and sum(max(0, len(p.ids) - p.masked) for p in s) <= 60


@pytest.mark.parametrize("length", [1, 5, 10, 300])
def test_short_texts_leave_no_padding(length):
    import numpy as np

    packer, sequences, n = Packer(), [], max(3000, 60_000 // length)
    for i in range(n):
        sequences += packer.add(Piece(i, 0, length, np.zeros(length, np.uint32)))
    *full, _ = sequences
    assert sum(sum(len(p.ids) for p in s) for s in full) > 0.99 * 2048 * len(full)
    assert sum(len(p.ids) for s in [*sequences, *packer.finish()] for p in s) == n * length


def test_masked_prompts_keep_the_loss_limit(spark):
    """Prompts of any length with an answer of 20 tokens at most, made up for this test."""
    rows = [(i, "word " * (i * 37 % 900), i % 21) for i in range(400)] + [(-1, "word " * 5000, None), (-2, None, 0)]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, answer int").coalesce(1), segments=40, loss=100, loss_tokens="answer")
    answers = {i: a for i, _, a in rows}
    sequences: dict[int, list] = {}
    for r in packed.collect():
        learnt = r.doc_tokens if answers[r.doc_id] is None else answers[r.doc_id]
        loss = max(0, r.start + r.length - max(r.start, r.doc_tokens - learnt))
        sequences.setdefault(r.sequence_id, []).append((r.length, loss))
    assert all(len(s) <= 40 and sum(n for n, _ in s) <= 2048 and sum(x for _, x in s) <= 100 for s in sequences.values())
    assert sum(n for s in sequences.values() for n, _ in s) == sum({r.doc_id: r.doc_tokens for r in packed.collect()}.values())


@pytest.mark.parametrize("job", [repeated_texts, drop_repeated_texts, remove_earlier_passages, similar_documents, keep_one_of_each, judge_documents, pack_documents])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []


def test_empty_mix(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    mixed, table = mix_sources(empty, F.array("source"), (5, 2, 1))
    assert mixed.collect() == [] and table.collect() == []


def test_shingles_of_short_texts():
    assert len(shingles("a b", 4)) == 1 and not shingles(" ", 4)
