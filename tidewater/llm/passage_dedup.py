"""Removal of passages that an earlier document has, byte for byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.fingerprints import bucket_count, in_bucket, shared_fingerprints, split_by
from tidewater.llm.storage import shuffle_width, stored
from tidewater.llm.text_arrays import BYTE_VALUES, U64, Texts, mix, owned, powers, prefix_hashes, range_hashes, repeated, slices

ANCHOR = 20
#: Documents that may share an anchor before its strings are compared one by one.
COMMON = 1000
_PIECES = "bucket int, keys binary, docs binary, starts binary, sizes binary, data binary, done boolean"


def stretches(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of each text that together hold all its strings of ``length`` bytes: key, start, end and text.

    The strings in a stretch share their smallest hash of ``ANCHOR`` bytes, which is the key. Equal strings have
    equal keys wherever they stand, so they can be found by comparing stretches of one key.
    """
    n, span = len(texts.data), length - ANCHOR + 1
    none = np.zeros(0, np.int64)
    if n < length:
        return none.astype(U64), none, none, none
    prefix = prefix_hashes(BYTE_VALUES[texts.data])
    _, down = powers(n)
    low = mix((prefix[ANCHOR:] - prefix[:-ANCHOR]) * down[: n - ANCHOR + 1])
    width = 1
    while width < span:
        step = min(width, span - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    fits = np.zeros(n + 1, np.int64)
    has = texts.ends - texts.starts >= length
    np.add.at(fits, texts.starts[has], 1)
    np.add.at(fits, texts.ends[has] - length + 1, -1)
    inside = np.cumsum(fits)[: len(low)] > 0
    new = inside.copy()
    new[1:] &= (low[1:] != low[:-1]) | ~inside[:-1]
    new[texts.starts[has]] = True
    starts = np.flatnonzero(new)
    stops = np.append(starts[1:], len(low))
    owner = np.searchsorted(texts.ends, starts, "right")
    ends = np.minimum(stops + length - 1, texts.ends[owner])
    return low[starts], starts, ends, owner


def anchors(length: int):
    def keys(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        found, _, _, owner = stretches(texts, length)
        once = np.sort(np.unique(owned(found, owner), return_index=True)[1])
        return found[once], owner[once]

    return keys


class Suffixes:
    """Suffixes of a byte string, compared up to ``limit`` bytes by their prefix polynomial hashes."""

    def __init__(self, data: np.ndarray, limit: int):
        self.data, self.limit = data, limit
        self.prefix = prefix_hashes(BYTE_VALUES[data])
        _, self.down = powers(len(data))
        self.whole = np.zeros(len(data), U64)
        count = max(0, len(data) - limit + 1)
        self.whole[:count] = (self.prefix[limit : limit + count] - self.prefix[:count]) * self.down[:count]
        padded = np.concatenate((data, np.zeros(8, np.uint8)))
        self.words = np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(data)].copy().view(">u8").ravel().astype(U64)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common beginning: a binary search for the longest one whose hashes agree."""
        length = np.where(self.whole[a] == self.whole[b], self.limit, 0)
        some = np.flatnonzero(length == 0)
        if len(some):
            a, b, shared = a[some], b[some], np.zeros(len(some), np.int64)
            start_a, start_b, down_a, down_b = self.prefix[a], self.prefix[b], self.down[a], self.down[b]
            step = 1 << (self.limit.bit_length() - 1)
            while step:
                to = np.minimum(shared + step, self.limit)
                same = (self.prefix[a + to] - start_a) * down_a == (self.prefix[b + to] - start_b) * down_b
                shared = np.where(same, to, shared)
                step >>= 1
            length[some] = shared
        return length

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the suffix at ``a`` comes before the one at ``b``; equal ones do not."""
        at = np.minimum(self.common(a, b), self.limit - 1)
        return self.data[a + at] < self.data[b + at]

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the first ``limit`` bytes are the same, judged by the bytes themselves."""
        same = self.whole[a] == self.whole[b]
        for k in [*range(0, self.limit - 8, 8), self.limit - 8]:
            same &= self.words[a + k] == self.words[b + k]
        return same

    def sort(self, at: np.ndarray, group: np.ndarray) -> np.ndarray:
        """For each suffix, the first one of its group that begins with the same ``limit`` bytes.

        A merge sort of all groups at once (equal ``group`` stand together). Each suffix starts as a run of its own; runs merge in pairs, and
        suffixes that turn out as equal neighbours go on as one, so that a string with many copies is soon a single entry.
        """
        same_as = np.arange(len(at))
        live = np.arange(len(at))
        start = np.searchsorted(group, group, "left")
        run = (start << 31) | (np.arange(len(at)) - start)
        while True:
            # Runs are blocks of equal numbers; a run's partner, if any, stands next to it.
            blocks = np.flatnonzero(np.concatenate(([True], run[1:] != run[:-1]))) if len(run) else run
            number, ends = run[blocks], np.append(blocks[1:], len(run))
            alone = np.ones(len(blocks), bool)
            same_group = number[1:] >> 31 == number[:-1] >> 31
            alone[1:] &= ~same_group
            alone[:-1] &= ~same_group
            if alone.all():
                break
            if alone.any():  # such a group is in order
                stay = np.repeat(~alone, ends - blocks)
                live, run = live[stay], run[stay]
                continue
            paired = np.zeros(len(blocks), bool)
            paired[:-1] = number[1:] == number[:-1] ^ 1
            paired[:-1] &= number[:-1] & 1 == 0
            partner = np.arange(len(blocks)) + paired
            partner[1:] -= paired[:-1]
            block = np.repeat(np.arange(len(blocks)), ends - blocks)
            has = partner != np.arange(len(blocks))
            own, low, high = blocks[block], np.where(has, blocks[partner], 0)[block], np.where(has, ends[partner], 0)[block]
            begin = np.where(low < high, np.minimum(own, low), own)
            first_other = low.copy()
            right = run & 1 == 1
            while len(some := np.flatnonzero(low < high)):
                middle = (low[some] + high[some]) // 2
                a, b = at[live[middle]], at[live[some]]
                # The left run's equal suffixes go first.
                less = np.where(right[some], ~self.before(b, a), self.before(a, b))
                low[some[less]] = middle[less] + 1
                high[some[~less]] = middle[~less]
            to = begin + (np.arange(len(live)) - own) + (low - first_other)
            order = np.empty_like(to)
            order[to] = np.arange(len(to))
            live, run = live[order], run[order]
            run = (run >> 31 << 31) | ((run & 0x7FFFFFFF) >> 1)
            near = np.flatnonzero(run[1:] == run[:-1])
            near = near[self.equal(at[live[near]], at[live[near + 1]])]
            if len(near):
                again = np.zeros(len(live), bool)
                again[near + 1] = True
                head = np.maximum.accumulate(np.where(again, 0, np.arange(len(live))))
                same_as[live[again]] = live[head[again]]
                live, run = live[~again], run[~again]
        while (further := same_as[same_as] != same_as).any():
            same_as[further] = same_as[same_as[further]]
        return same_as


def gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of all ranges, one after the other."""
    to = np.concatenate(([0], np.cumsum(sizes)))
    return data[np.arange(to[-1]) + np.repeat(starts - to[:-1], sizes)]


def in_smaller_document(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether a range's whole content is also a range of a smaller document; equal hashes are verified by the bytes."""
    content = owned(mix(range_hashes(prefix_hashes(BYTE_VALUES[data]), starts, starts + sizes)), sizes)
    some = np.flatnonzero(repeated(content)[0])
    out = np.zeros(len(starts), bool)
    if len(some):
        order = some[np.lexsort((docs[some], content[some]))]
        head = np.concatenate(([True], content[order][1:] != content[order][:-1]))
        first = order[np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]
        later = docs[first] < docs[order]
        order, first = order[later], first[later]
        if len(order):
            same = gather(data, starts[order], sizes[order]) == gather(data, starts[first], sizes[order])
            out[order] = np.logical_and.reduceat(same, np.cumsum(sizes[order]) - sizes[order])
    return out


def by_key(keys: np.ndarray, sizes: np.ndarray, size: int = 1 << 20) -> Iterator[np.ndarray]:
    """Positions in parts of about ``size`` bytes that never divide a key, to keep the arrays of a part small."""
    order = np.argsort(keys, kind="stable")
    before = np.cumsum(sizes[order]) - sizes[order]
    first = np.searchsorted(keys[order], keys[order], "left")
    yield from np.split(order, np.flatnonzero(np.diff(before[first] // size)) + 1)


def earlier_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray, docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings of ``length`` bytes that a stretch of a smaller document has too: stretch, and first and last start.

    Suffixes that share key and first eight bytes are sorted together, others cannot begin with the same string.
    """
    suffixes = Suffixes(data, length)
    counts = ends - starts - length + 1
    owner = np.repeat(np.arange(len(starts)), counts)
    at = np.arange(len(owner)) + np.repeat(starts - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
    group = mix(suffixes.words[at] ^ mix(keys[owner].astype(U64)))
    some = np.flatnonzero(repeated(group)[0])
    some = some[np.argsort(group[some], kind="stable")]
    covered = np.zeros(len(at), bool)
    if len(some):
        same_as = suffixes.sort(at[some], group[some])
        own = docs[owner[some]]
        smallest = own.copy()
        np.minimum.at(smallest, same_as, own)
        covered[some] = smallest[same_as] < own
    begins = covered.copy()
    begins[1:] &= ~covered[:-1] | (owner[1:] != owner[:-1])
    stops = covered.copy()
    stops[:-1] &= ~covered[1:] | (owner[1:] != owner[:-1])
    first, last = np.flatnonzero(begins), np.flatnonzero(stops)
    return owner[first], at[first], at[last]


_OTHER_VALUES = mix(BYTE_VALUES)


def strings_of(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every string of ``length`` bytes in the stretches: two unrelated hashes as one row, its stretch and its place there."""
    counts = sizes - length + 1
    stretch = np.repeat(np.arange(len(starts)), counts)
    place = np.arange(len(stretch)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = starts[stretch] + place
    hashes = [mix(range_hashes(prefix_hashes(values[data]), at, at + length)) for values in (BYTE_VALUES, _OTHER_VALUES)]
    return np.stack(hashes, 1), stretch, place


def behind_a_smaller_document(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether a smaller document has a string, too."""
    order = np.lexsort((docs, hashes[:, 1], hashes[:, 0]))
    ordered = hashes[order]
    head = np.concatenate(([True], (ordered[1:] != ordered[:-1]).any(1))) if len(order) else np.zeros(0, bool)
    smallest = docs[order][np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]
    out = np.zeros(len(docs), bool)
    out[order] = smallest < docs[order]
    return out


def joined_runs(docs: np.ndarray, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, begin and end of the ranges that strings at neighbouring places cover."""
    order = np.lexsort((places, docs))
    docs, places = docs[order], places[order]
    apart = (docs[1:] != docs[:-1]) | (places[1:] > places[:-1] + 1)
    first, last = np.concatenate(([True], apart))[: len(docs)], np.concatenate((apart, [True]))[: len(docs)]
    return docs[first], places[first], places[last] + length


def documents_packed(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, packed)``: texts in compressed form, as they are twice dealt out by document."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            packed = pa.array([codec.compress(t.as_buffer(), asbytes=True) for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), packed], ["doc_id", "n_bytes", "packed"])

    return documents.select("doc_id", "text").mapInArrow(pack, "doc_id long, n_bytes long, packed binary")


def unpacked(batches: Iterator[pa.RecordBatch], size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Batches of about ``size`` bytes with ``text`` in place of its compressed form."""
    codec = pa.Codec("zstd")
    for batch in batches:
        total, at = np.cumsum(batch.column("n_bytes").to_numpy()), 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + size, "right")))
            part = batch.slice(at, to - at)
            at = to
            texts = [codec.decompress(p.as_buffer(), n, asbytes=True) if n else b"" for p, n in zip(part.column("packed"), part.column("n_bytes").to_pylist(), strict=True)]
            yield part.set_column(part.schema.get_field_index("packed"), "text", pa.array(texts, pa.binary()))


def remove_earlier_passages(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 50, common: int = COMMON
) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)``: every document without the passages that an earlier one has.

    A byte goes if a string of ``length`` bytes covers it that also starts in a document with a smaller id; all strings are
    judged on the input. ``kept`` has the UTF-8 bytes that remain. Null texts are empty; rows without an id keep all their
    text and take it from none. One row per input row. Ids are unique: rows that share one lose what either of them loses.

    1. A document that repeats an earlier one as a whole is settled by its digest.
    2. Of every other text, the stretches are sought whose key another document has (``shared_fingerprints``).
    3. Stretches of one key meet in one task, equal ones of a task's documents only once; a suffix sort finds the common strings.
       An anchor that more than ``common`` documents have, such as a set phrase, would fill one task. Of its stretches, hashes of
       the single strings are sent instead, dealt out by hash, and of equal ones only the smallest document's.
    4. The covered ranges return to their document.
    """
    buckets, string_buckets = bucket_count(documents), shuffle_width(documents)
    named = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    known = named.where("doc_id is not null")
    digests = stored(known.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest")), "passage-digests")
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = digests.join(firsts, "digest").where("doc_id > first").select("doc_id").distinct()

    shared = shared_fingerprints(known, anchors(length), buckets, chunk=1 << 20)
    often = F.when(F.col("holders") > common, F.col("key"))
    sought = shared.groupBy("doc_id").agg(F.collect_list("key").alias("keys"), F.collect_list(often).alias("often")).join(copies, "doc_id", "left_anti")

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in unpacked(batches):
            rows = []
            found, single = [], []
            for part in slices(iter([batch]), "text"):
                texts = Texts(part.column("text"))
                keys, starts, ends, owner = stretches(texts, length)
                keys = in_bucket(keys, buckets)
                own = owned(keys, owner)
                hit, many = (np.isin(own, owned(part.column(c).flatten().to_numpy().view(U64), np.repeat(np.arange(len(texts)), part.column(c).value_lengths().to_numpy()))) for c in ("keys", "often"))
                docs = part.column("doc_id").to_numpy()
                if many.any():
                    hashes, stretch, place = strings_of(texts.data, starts[many], (ends - starts)[many], length)
                    of = owner[many][stretch]
                    single.append((hashes, docs[of], starts[many][stretch] + place - texts.starts[of]))
                hit &= ~many
                keys, starts, ends, owner = keys[hit], starts[hit], ends[hit], owner[hit]
                sizes = ends - starts
                found.append((keys, docs[owner], starts - texts.starts[owner], sizes, gather(texts.data, starts, sizes)))
            keys, docs, starts, sizes, data = (np.concatenate(x) for x in zip(*found, strict=True))
            offset = np.cumsum(sizes) - sizes
            done = in_smaller_document(data, offset, sizes, docs)
            bucket = (keys >> U64(32)).astype(np.int64)
            for is_done, part in ((True, np.flatnonzero(done)), (False, np.flatnonzero(~done))):
                for b, at in split_by(np.argsort(bucket[part], kind="stable"), bucket[part]):
                    at = part[at]
                    size = sizes[at]
                    body = b"" if is_done else gather(data, offset[at], size).tobytes()
                    rows.append((b, keys[at].astype("<u4").tobytes(), docs[at].tobytes(), starts[at].astype("<u4").tobytes(), size.astype("<u4").tobytes(), pa.compress(body, "zstd", asbytes=True), is_done))
            if single:
                hashes, docs, places = (np.concatenate(x) for x in zip(*single, strict=True))
                later = behind_a_smaller_document(hashes, docs)
                of, begins, ends = joined_runs(docs[later], places[later], length)
                if len(of):
                    rows.append((int(of[0] % buckets), b"", of.tobytes(), begins.astype("<u4").tobytes(), (ends - begins).astype("<u4").tobytes(), b"", True))
                hashes, docs, places = hashes[~later], docs[~later], places[~later]
                bucket = (hashes[:, 0] % U64(string_buckets)).astype(np.int64) + buckets
                for b, at in split_by(np.argsort(bucket, kind="stable"), bucket):
                    rows.append((b, hashes[at].tobytes(), docs[at].tobytes(), places[at].astype("<u4").tobytes(), b"", b"", None))
            columns = [*zip(*rows, strict=True)] or [[]] * 7
            kinds = [pa.int32(), *[pa.binary()] * 5, pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [x.split()[0] for x in _PIECES.split(", ")])

    def ranges_in(data: np.ndarray, keys: np.ndarray, docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        at = np.cumsum(sizes) - sizes
        done = in_smaller_document(data, at, sizes, docs)
        whole = docs[done], starts[done], (starts + sizes)[done]
        keys, docs, starts, sizes, at = keys[~done], docs[~done], starts[~done], sizes[~done], at[~done]
        stretch, first, last = earlier_strings(data, at, at + sizes, keys, docs, length)
        shift = starts[stretch] - at[stretch]
        return [whole, (docs[stretch], first + shift, last + shift + length)]

    def compare(pieces: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        open_, single = [], []
        for row in pieces.to_pylist():
            keys, starts, sizes = (np.frombuffer(row[c], "<u4").astype(np.int64) for c in ("keys", "starts", "sizes"))
            docs = np.frombuffer(row["docs"], np.int64)
            if row["done"] is None:
                single.append((np.frombuffer(row["keys"], U64).reshape(-1, 2), docs, starts))
            elif row["done"]:
                out.append((docs, starts, starts + sizes))
            else:
                open_.append((keys, docs, starts, sizes, np.frombuffer(pa.decompress(row["data"], int(sizes.sum()), "zstd", asbytes=True), np.uint8)))
        if open_:
            keys, docs, starts, sizes, data = (np.concatenate(x) for x in zip(*open_, strict=True))
            offset = np.cumsum(sizes) - sizes
            for part in by_key(keys, sizes):
                out += ranges_in(gather(data, offset[part], sizes[part]), keys[part], docs[part], starts[part], sizes[part])
        if single:
            hashes, docs, places = (np.concatenate(x) for x in zip(*single, strict=True))
            later = behind_a_smaller_document(hashes, docs)
            out.append(joined_runs(docs[later], places[later], length))
        docs, begins, ends = (np.concatenate(x) for x in zip(*out, strict=True))
        return pa.table({"doc_id": docs, "begin": begins.astype(np.int64), "end": ends.astype(np.int64)})

    packed = documents_packed(named)
    pieces = packed.where("doc_id is not null").join(sought, "doc_id").mapInArrow(cut_out, _PIECES)
    ranges = pieces.groupBy("bucket").applyInArrow(compare, "doc_id long, begin long, end long")
    covered = ranges.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("ranges"))
    marks = covered.unionByName(copies.withColumn("ranges", F.expr(f"array(named_struct('begin', 0L, 'end', {2**40}L))")))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in unpacked(batches):
            for batch in slices(iter([whole]), "text"):
                texts = Texts(batch.column("text"))
                rows = []
                for i, ranges_ in enumerate(batch.column("ranges").to_pylist()):
                    body, parts, at, removed, spans, last = texts.piece(i), [], 0, 0, 0, -1
                    for r in ranges_ or () if len(body) >= length else ():
                        begin, end = max(r["begin"], at), min(r["end"], len(body))
                        if end > at:
                            spans += begin != last
                            parts.append(body[at:begin])
                            removed += end - begin
                            at = last = end
                    kept = b"".join([*parts, body[at:]])
                    rows.append((len(body), removed, spans, kept))
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), [*[pa.int64()] * 3, pa.binary()], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return packed.join(marks, "doc_id", "left").mapInArrow(strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
