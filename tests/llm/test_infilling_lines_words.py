"""Infilling, shared lines and spelling variants against plain versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import duckdb
import pytest
import zstandard
from pyspark.sql import functions as F

from tests.llm.plain import arranged, variants, without_common_lines
from tidewater.llm import jobs
from tidewater.llm.infilling import fill_in_middle, frame_documents, with_digests
from tidewater.llm.line_dedup import drop_common_lines, line_keys
from tidewater.llm.spelling_variants import count_words, group_variants, letter_runs, near_pairs, with_typing_errors

LINE = "A line that is long enough to be compared at all, ÄÖÜ"


def made_up_texts(seed: int = 5) -> list[tuple[int | None, str | None]]:
    rng = random.Random(seed)
    texts: list[str | None] = ["".join(rng.choice("ab é🙂\n<PSM>") for _ in range(rng.randint(1, 300))) for _ in range(60)]
    texts += [None, "", "\n", "x", "<P>", "<S", "M>", "🙂" * 5000, "word " * 40_000]
    texts += [f"own {i}\n{LINE}\n \t{LINE.replace('A', 'a')}\r\nlast" for i in range(7)] + [f"{LINE}\n" * 200, LINE]
    texts += [f"{LINE[:39]}\n{i}" for i in range(6)] + [f"{LINE[:40]}\n{i}" for i in range(6)]
    rows: list[tuple[int | None, str | None]] = [(3 * i + 1, t) for i, t in enumerate(texts)]
    return rows + [rows[70], rows[71], (rows[72][0], f"other\n{LINE}"), (None, f"{LINE}\nno id"), (None, None)]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts with further columns whose names the operators also use inside."""
    frame = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    return frame.select("*", *[F.lit("x").alias(c) for c in ("version", "line", "key", "dropped", "frames", "n", "word", "form")]).cache()


@pytest.mark.parametrize("frame_chars", [7, 1 << 16])
def test_infilling_moves_parts_and_loses_nothing(documents, texts, frame_chars):
    made = fill_in_middle(frame_documents(documents, frame_chars)).cache()
    stream = lambda frames: zstandard.ZstdDecompressor().stream_reader(b"".join(frames), read_across_frames=True).read().decode()
    got = sorted(((r.doc_id, r.form, stream(r.output)) for r in made.collect()), key=str)
    assert got == sorted(((i, *arranged(i, t)) for i, t in texts), key=str)
    assert {form for _, form, _ in got} == {"plain", "psm", "spm"}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    digests = sorted(((r.doc_id, r.output_sha256, r.restored_sha256) for r in with_digests(made).collect()), key=str)
    assert digests == sorted(((i, sha(arranged(i, t)[1]), sha(t or "")) for i, t in texts), key=str)


def test_only_frames_with_a_cut_are_made_anew(spark):
    """A long text's other frames go into the new text as they are."""
    framed = frame_documents(spark.createDataFrame([(7, "".join(map(str, range(20_000))))], "doc_id long, text string"), 1000)
    (before,), (after,) = framed.collect(), fill_in_middle(framed, plain_percent=0).collect()
    assert len(set(before.frames) - set(after.output)) <= 2


@pytest.mark.parametrize(("min_chars", "min_documents"), [(40, 5), (1, 2)])
def test_common_lines(documents, texts, min_chars, min_documents):
    got = sorted((tuple(r) for r in drop_common_lines(documents, min_chars, min_documents).collect()), key=str)
    assert got == sorted(without_common_lines(texts, min_chars, min_documents), key=str)


def test_short_lines_are_never_sent(documents):
    assert line_keys(documents, 10**6).count() == 0


def test_variants_of_made_up_words(spark):
    """Words of a small alphabet, so that many are near each other, doubled letters and accents among them."""
    rng = random.Random(1)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(6, 8))) for _ in range(400)} | {"aaaaaa", "aaaaaaa", "aaaaaaaa", "zzzzzz"}
    counts = {w: int(5 * 6 ** rng.randint(0, 5)) + rng.randint(0, 1) for w in words}
    frame = spark.createDataFrame(list(counts.items()), "word string, n long")
    want = variants(counts)
    assert {r.word: tuple(r)[1:] for r in group_variants(frame.withColumn("half", F.lit(1))).collect()} == want
    assert near_pairs(frame).count() * 2 == sum(v[3] for v in want.values())
    assert any(v[1] not in (w, v[0]) for w, v in want.items())


def test_words_and_typing_errors(spark):
    rows = [(i, "Straße ÉCOLE école; don't " * 3) for i in range(40)] + [(None, "école"), (1, None), (2, ""), (3, "7 _")]
    runs = letter_runs(spark.createDataFrame(rows, "doc_id long, text string"))
    want = Counter()
    for i in range(40):
        for word in ("straße", "École", "école", "don", "t"):
            chance = zlib.crc32(f"{i}:{word}".encode())
            k = chance % len(word)
            want[word[:k] + word[k + 1 :] if chance % 3 == 0 else word] += 3
    chance = zlib.crc32(":école".encode())
    want["école" if chance % 3 else "école"[: chance % 5] + "école"[chance % 5 + 1 :]] += 1
    assert {r.word: r.n for r in count_words(with_typing_errors(runs, 3), 1, 1).collect()} == {w: n for w, n in want.items() if w}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert with_digests(fill_in_middle(frame_documents(none))).count() == 0
    assert drop_common_lines(none).count() == 0
    assert group_variants(count_words(letter_runs(none))).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job", ["infilling_report", "common_lines_removed"])
def test_reports_match_sql(spark, request, folder, job):
    path = request.getfixturevalue(folder)
    sql = {"infilling_report": jobs.INFILLING_SQL, "common_lines_removed": jobs.COMMON_LINES_SQL}[job]
    con = duckdb.connect()
    con.execute(f"create view documents as select * from read_parquet('{os.path.join(path, 'documents.parquet')}')")
    assert sorted(map(tuple, getattr(jobs, job)(spark, path).collect()), key=str) == sorted(con.execute(sql).fetchall(), key=str)
