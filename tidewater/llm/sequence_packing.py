"""Packing token pieces into fixed-length training sequences under several limits at once."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary file's tokens and ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Token ids of texts. ``tokenizer`` is the vocabulary's tokenizer file, as text; tokens that it adds have their own ids."""

    def __init__(self, ranks: dict[bytes, int], tokenizer: str) -> None:
        import tiktoken

        added = {token["content"]: token["id"] for token in json.loads(tokenizer)["added_tokens"]}
        self.fast = tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self.tokenizer, self.thorough = tokenizer, None

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # it cannot split about a million white-space characters in a row
            from tokenizers import Tokenizer

            self.thorough = self.thorough or Tokenizer.from_str(self.tokenizer)
            return np.array(self.thorough.encode(text, add_special_tokens=False).ids, np.uint32)


@dataclass
class Piece:
    """Tokens of a document from ``start`` on; the model learns nothing from the first ``masked`` of them."""

    doc_id: object
    start: int
    doc_tokens: int
    ids: np.ndarray
    masked: int = 0

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return Piece(self.doc_id, self.start, self.doc_tokens, self.ids[:n], min(self.masked, n)), Piece(
            self.doc_id, self.start + n, self.doc_tokens, self.ids[n:], max(0, self.masked - n)
        )

    def needs(self) -> tuple[int, int, int]:
        """Tokens, segments and loss tokens that the piece takes up."""
        return len(self.ids), 1, max(0, len(self.ids) - self.masked)


@dataclass
class Packer:
    """Fills sequences from a pool of pieces by the dot-product heuristic.

    A piece needs tokens, one segment and loss tokens; each as a share of the limits.
    The piece that goes next is the one that fits and whose needs have the largest dot product with the room that
    is left, so scarce room is kept for pieces that need little of it. Where none fits whole, the longest is cut.
    The pool holds some sequences' worth of tokens, however short the pieces are.
    """

    tokens: int = 2048
    segments: int = 2048
    loss: int = 2048
    pool_size: int = 1024
    pool: list[Piece] = field(default_factory=list)
    waiting: int = 0

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece.ids) >= (n := min(self.tokens, piece.masked + self.loss)):
            part, piece = piece.cut(n)
            if n == self.tokens:
                yield [part]
            else:  # others may use the rest of its sequence
                self.pool.append(part)
                self.waiting += n
        if len(piece.ids):
            self.pool.append(piece)
            self.waiting += len(piece.ids)
        if len(self.pool) >= self.pool_size and self.waiting >= 4 * self.tokens:
            yield from self._fill(self.pool_size // 2, 2 * self.tokens)

    def finish(self) -> Iterator[list[Piece]]:
        """The rest; the last sequence is cut into lengths that are powers of two and need no padding."""
        *whole, last = [*self._fill(0, 1)] or [[]]
        yield from whole
        total = sum(len(p.ids) for p in last)
        while total:
            room, part = 1 << (total.bit_length() - 1), []
            total -= room
            while room:
                head, rest = last[0].cut(min(room, len(last[0].ids)))
                part.append(head)
                room -= len(head.ids)
                last[:1] = [rest] if len(rest.ids) else []
            yield part

    def _fill(self, keep: int, keep_tokens: int) -> Iterator[list[Piece]]:
        """Sequences, as long as more than ``keep`` pieces and at least ``keep_tokens`` tokens wait."""
        limits = np.array([self.tokens, self.segments, self.loss], float)
        sizes = np.array([p.needs() for p in self.pool], float).reshape(-1, 3) / limits
        free, left = np.ones(len(self.pool), bool), len(self.pool)
        while left > keep and self.waiting >= keep_tokens:
            room, sequence = np.ones(3), []
            while left and room[0] * self.tokens >= 0.5 and room[1] * self.segments >= 0.5:
                fits = free & (sizes <= room + 1e-9).all(1)
                if fits.any():
                    best = int(np.argmax(np.where(fits, sizes @ room, -1)))
                    sequence.append(self.pool[best])
                    room -= sizes[best]
                    free[best] = False
                    left -= 1
                    continue
                best = int(np.argmax(np.where(free, sizes[:, 0], -1)))
                piece = self.pool[best]
                n = round(min(room[0] * self.tokens, piece.masked + room[2] * self.loss))
                if n < 1:
                    break
                head, self.pool[best] = piece.cut(n)
                sequence.append(head)
                room -= np.array(head.needs()) / limits
                sizes[best] = np.array(self.pool[best].needs()) / limits
            self.waiting -= sum(len(p.ids) for p in sequence)
            yield sequence
        self.pool = [p for p, f in zip(self.pool, free, strict=True) if f]


def pack_documents(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    tokens: int = 2048,
    segments: int = 2048,
    loss: int = 2048,
    end_id: int = 1,
    vocabulary: str | None = None,
    loss_tokens: str | None = None,
) -> DataFrame:
    """Tokenised ``documents``, each followed by ``end_id``, packed into sequences of ``tokens`` ids.

    Returns a row per piece: the document, the piece's ``start`` in it, its ``length`` and ``ids`` (32-bit
    little-endian), ``doc_tokens``, and its ``sequence_id`` and ``offset`` there. A task packs the documents that it reads
    and keeps a bounded pool of pieces, so nothing is shuffled; each task ends with sequences of a
    power of two. Null texts are empty and consist of the end id.

    A sequence holds at most ``segments`` pieces and ``loss`` tokens that the model learns from. ``loss_tokens`` names a
    column with the number of these in each document, its last ones, as answers follow their prompts; without it, or where it is null,
    all count. ``vocabulary`` is a byte-level rank file,
    by default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR names, with its tokenizer file (``.json``) beside it;
    only the driver reads them.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(f"{os.path.splitext(path)[0]}.json", encoding="utf-8") as file:
        files = documents.sparkSession.sparkContext.broadcast((read_ranks(path), file.read()))
    learnt = F.col(loss_tokens) if loss_tokens else F.lit(None)
    named = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), learnt.cast("long").alias("learnt"))
    kind = named.schema["doc_id"].dataType

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*files.value)
        packer, count, base = Packer(tokens, segments, loss), 0, TaskContext.get().partitionId() << 33
        arrow_kind, rows = None, []

        def placed(sequences: Iterator[list[Piece]]) -> None:
            nonlocal count
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    rows.append((p.doc_id, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, base + count, offset))
                    offset += len(p.ids)
                count += 1

        def flush() -> pa.RecordBatch:
            columns = [*zip(*rows, strict=True)] or [[]] * 7
            kinds = [arrow_kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", *(x.split()[0] for x in _SCHEMA.split(", "))]
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            arrow_kind = batch.schema.field("doc_id").type
            for key, value, answer in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("learnt").to_pylist(), strict=True):
                ids = np.append(encoder.ids(value.as_py() or ""), end_id).astype("<u4")
                placed(packer.add(Piece(key, 0, len(ids), ids, 0 if answer is None else max(0, len(ids) - answer))))
                if len(rows) >= 2000:
                    yield flush()
        if arrow_kind is not None:
            placed(packer.finish())
            yield flush()

    return named.mapInArrow(pack, f"doc_id {kind.simpleString()}, {_SCHEMA}")
