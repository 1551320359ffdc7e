"""Which fingerprints of a document also occur in another one."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.llm.storage import shuffle_width
from tidewater.llm.text_arrays import U64, Texts, repeated, slices

_LOW = U64(0xFFFFFFFF)
_ASK = "bucket int, keys binary, docs binary, open boolean"


def in_bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Fingerprints as they are compared: the bucket above, 32 bits of the key below."""
    return ((keys >> U64(32)) % U64(buckets) << U64(32)) | (keys & _LOW)


def split_by(order: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each value with its positions."""
    ordered = values[order]
    cuts = np.flatnonzero(np.diff(ordered)) + 1
    for part in np.split(order, cuts) if len(order) else ():
        yield int(values[part[0]]), part


def shared_fingerprints(
    documents: DataFrame, fingerprints: Callable[[Texts], tuple[np.ndarray, np.ndarray]], buckets: int, chunk: int = 1 << 21
) -> DataFrame:
    """``(doc_id, key, holders)`` for every fingerprint that two or more rows of ``documents`` (``doc_id`` long, ``text``) have.

    ``fingerprints`` gives a batch's 64-bit keys and the text of each, no key twice for a text. A task compares about ``chunk``
    keys at a time and asks for each only once, however many of its documents have it; so a key that most documents have
    is a row per chunk for its bucket. ``key`` is ``in_bucket`` of the fingerprint and ``holders`` the number of rows that have it. With buckets in proportion to the input, about one key
    in 10,000 is reported though only one document has it; none is missed.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0

        def send() -> pa.RecordBatch:
            keys, docs = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            keys = in_bucket(keys, buckets)
            found, later = repeated(keys)
            rows = []
            for is_open, part in ((True, np.flatnonzero(~later)), (False, np.flatnonzero(found))):
                bucket = (keys[part] >> U64(32)).astype(np.int64)
                for b, at in split_by(np.argsort(bucket, kind="stable"), bucket):
                    at = part[at]
                    # The sign of an open question tells that this task has answered it for its own documents.
                    low = (keys[at] & _LOW).astype("<u4")
                    rows.append((b, low.tobytes(), docs[at].tobytes(), is_open) if not is_open else (b, low.tobytes() + np.packbits(found[at]).tobytes(), docs[at].tobytes(), True))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            kinds = [pa.int32(), pa.binary(), pa.binary(), pa.bool_()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["bucket", "keys", "docs", "open"])

        for batch in slices(batches, "text"):
            keys, owner = fingerprints(Texts(batch.column("text")))
            held.append((keys, batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)[owner]))
            size += len(keys)
            if size >= chunk:
                yield send()
                size = 0
        if held:
            yield send()

    def answer(asked: pa.Table) -> pa.Table:
        keys, docs, known = [], [], []
        out_keys, out_docs = [], []
        bucket = U64(asked.column("bucket")[0].as_py()) << U64(32)
        for k, d, is_open in zip(*(asked.column(c).to_pylist() for c in ("keys", "docs", "open")), strict=True):
            ids = np.frombuffer(d, np.int64)
            low = np.frombuffer(k, "<u4", len(ids))
            if is_open:
                keys.append(low)
                docs.append(ids)
                known.append(np.unpackbits(np.frombuffer(k, np.uint8, offset=4 * len(ids)), count=len(ids)).astype(bool))
            else:
                out_keys.append(low)
                out_docs.append(ids)
        if keys:
            low, ids, told = np.concatenate(keys), np.concatenate(docs), np.concatenate(known)
            new = repeated(low.astype(U64))[0] & ~told
            out_keys.append(low[new])
            out_docs.append(ids[new])
        found = np.concatenate(out_keys).astype(U64) | bucket
        _, at, holders = np.unique(found, return_inverse=True, return_counts=True)
        return pa.table({"doc_id": np.concatenate(out_docs), "key": found.view(np.int64), "holders": holders[at]})

    asked = documents.select("doc_id", "text").mapInArrow(ask, _ASK)
    return asked.groupBy("bucket").applyInArrow(answer, "doc_id long, key long, holders long")


def bucket_count(df: DataFrame) -> int:
    """Buckets in proportion to the input, a few for each shuffle partition so that these are even."""
    return 4 * shuffle_width(df)
