"""Fill-in-the-middle training texts, made from texts stored in compressed frames.

A text is kept as independent zstandard frames with the number of characters before each. Moving its parts opens only the
frames that hold a cut; all others go into the new text as they are. Joined, the frames of a text are one zstandard stream.
The frame table is made once and serves any number of arrangements.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = MARKS = (b"<P>", b"<S>", b"<M>")
PLAIN, SUFFIX_FIRST, PREFIX_FIRST = "plain", "spm", "psm"

_packer, _opener = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()
_MARK_FRAMES = {mark: _packer.compress(mark) for mark in MARKS}


def frame_text(text: str, frame_chars: int) -> tuple[list[bytes], list[int]]:
    """The frames of a text, and the characters before each and in all. An empty text has no frame."""
    cuts = range(0, len(text), frame_chars)
    return [_packer.compress(text[i : i + frame_chars].encode()) for i in cuts], [*cuts, len(text)]


def frames_between(frames: list[bytes], starts: list[int], begin: int, end: int) -> Iterator[bytes]:
    """Frames of the characters [begin, end); those that reach beyond are opened and cut."""
    for i in range(max(0, bisect_right(starts, begin) - 1), len(frames)):
        first, last = starts[i], starts[i + 1]
        if first >= end:
            return
        if begin <= first and last <= end:
            yield frames[i]
        elif begin < end:
            yield _packer.compress(_opener.decompress(frames[i]).decode()[max(0, begin - first) : end - first].encode())


def arrange(frames: list[bytes], starts: list[int], form: str, first: int, second: int) -> list[bytes]:
    """The frames of the training text whose middle is [first, second); every mark is a frame of its own."""
    if form == PLAIN:
        return frames
    ranges = {PREFIX: (0, first), SUFFIX: (second, starts[-1]), MIDDLE: (first, second)}
    order = (SUFFIX, PREFIX, MIDDLE) if form == SUFFIX_FIRST else (PREFIX, SUFFIX, MIDDLE)
    return [frame for mark in order for frame in (_MARK_FRAMES[mark], *frames_between(frames, starts, *ranges[mark]))]


def digests(output: list[bytes], form: str) -> tuple[str, str]:
    """SHA-256 of an arranged text, and of the text that it was made from, one open frame at a time."""
    whole, parts = hashlib.sha256(), {mark: [] for mark in MARKS}
    part = parts[PREFIX]
    for frame in output:
        content = _opener.decompress(frame)
        whole.update(content)
        if form != PLAIN and content in parts:
            part = parts[content]
        else:
            part.append(frame)
    restored = hashlib.sha256()
    for mark in (PREFIX, MIDDLE, SUFFIX):
        for frame in parts[mark]:
            restored.update(_opener.decompress(frame))
    return whole.hexdigest(), restored.hexdigest()


def _map_rows(df: DataFrame, work: Callable[..., tuple], schema: pa.Schema, ddl: str, rows_at_once: int = 256) -> DataFrame:
    """``work`` on the values of every row, a few rows at a time so that long texts don't add up."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), rows_at_once):
                done = [work(*row) for row in zip(*(c.to_pylist() for c in batch.slice(at, rows_at_once).columns), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done, strict=True), schema, strict=True)], schema=schema)

    return df.mapInArrow(apply, ddl)


def frame_documents(documents: DataFrame, frame_chars: int = 1 << 16) -> DataFrame:
    """``(doc_id, marked, frames, starts)`` for every row of ``documents`` (``doc_id``, ``text``); null texts are empty.

    ``frames`` holds ``frame_chars`` characters each, ``starts`` the characters before each frame and, last, in the whole
    text. ``marked`` tells that the text contains one of the marks. Other columns aren't used.
    """
    text = F.coalesce("text", F.lit(""))
    marked = F.greatest(*[F.contains(text, F.lit(mark.decode())) for mark in MARKS])
    schema = pa.schema([("doc_id", pa.int64()), ("marked", pa.bool_()), ("frames", pa.list_(pa.binary())), ("starts", pa.list_(pa.int64()))])
    return _map_rows(
        documents.select(F.col("doc_id").cast("long"), marked.alias("marked"), text.alias("text")),
        lambda doc_id, marked, text: (doc_id, marked, *frame_text(text, frame_chars)),
        schema, "doc_id long, marked boolean, frames array<binary>, starts array<long>",
    )


def _chance(seed: str, number: int) -> Column:
    """One of eight numbers below 2**32 that follow from the seed and the id; a missing id reads as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def fill_in_middle(framed: DataFrame, seed: str = "1", plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)`` for every row that ``frame_documents`` gave.

    ``output`` holds the frames of ``<P>prefix<S>suffix<M>middle`` (form ``psm``), of ``<S>suffix<P>prefix<M>middle``
    (``spm``) or of the text itself (``plain``, with null part lengths). Empty texts, texts that contain a mark and about
    ``plain_percent`` of the others stay plain. ``n`` is the text's length in characters. The same id and seed always give
    the same cuts.
    """
    n = F.element_at("starts", -1)
    plain = (n == 0) | F.col("marked") | (_chance(seed, 3) % 100 >= 100 - plain_percent)
    form = F.when(plain, PLAIN).when(_chance(seed, 4) % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    cuts = [_chance(seed, i) % (n + 1) for i in (1, 2)]
    chosen = framed.select("doc_id", "frames", "starts", form.alias("form"), F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second"))

    def arranged(doc_id: int | None, frames: list[bytes], starts: list[int], form: str, first: int, second: int) -> tuple:
        parts = (None, None) if form == PLAIN else (first, second - first)
        return doc_id, starts[-1], form, *parts, arrange(frames, starts, form, first, second)

    schema = pa.schema([
        ("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
        ("output", pa.list_(pa.binary())),
    ])
    return _map_rows(chosen, arranged, schema, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output array<binary>")


def with_digests(arranged: DataFrame) -> DataFrame:
    """The rows of ``fill_in_middle`` with ``output_sha256`` and ``restored_sha256`` in place of ``output``."""
    kept = ["doc_id", "n", "form", "prefix_chars", "middle_chars"]
    schema = pa.schema([(c, pa.string() if c == "form" else pa.int64()) for c in kept] + [("output_sha256", pa.string()), ("restored_sha256", pa.string())])
    return _map_rows(
        arranged.select(*kept, "output"),
        lambda doc_id, n, form, prefix, middle, output: (doc_id, n, form, prefix, middle, *digests(output, form)),
        schema, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string",
    )
