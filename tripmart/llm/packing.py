"""Packing of token sequences by vector bin packing.

A training sequence has three limits: tokens, segments and tokens that bear
loss.  The dot-product heuristic (Panigrahy et al., 2011) fills one sequence at
a time with the example whose needs, weighted by how scarce each resource is
among the waiting examples, point most along what is still free.  Each task
packs its own rows from a pool of bounded size, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.tokens import encoder


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


@dataclass
class _Piece:
    """Ids ``start`` to ``stop`` of one row; loss falls on the ids from ``loss_from`` on."""

    row: int
    start: int
    stop: int
    loss_from: int

    def needs(self) -> tuple[int, int, int]:
        return self.stop - self.start, 1, self.stop - max(self.start, min(self.loss_from, self.stop))

    def cut(self, free: np.ndarray) -> _Piece | None:
        """Split off the longest head that fits into ``free``."""
        if free[1] < 1:
            return None
        stop = min(self.start + int(free[0]), max(self.start, self.loss_from) + int(free[2]), self.stop)
        if stop <= self.start:
            return None
        head = _Piece(self.row, self.start, stop, self.loss_from)
        self.start = stop
        return head


class Packer:
    """Fill sequences from a pool of waiting pieces; pieces may be cut to fill the last gap."""

    def __init__(self, limits: Limits, pool: int = 512):
        self._full = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self._pool = pool
        self._waiting: list[_Piece] = []

    def add(self, piece: _Piece) -> Iterator[list[_Piece]]:
        """Take a piece in; return the sequences that this completes."""
        while piece.stop > piece.start and any(np.array(piece.needs()) > self._full):
            yield [piece.cut(self._full)]
        if piece.stop > piece.start:
            self._waiting.append(piece)
        if len(self._waiting) >= 2 * self._pool:
            yield from self._fill(self._pool)

    def finish(self) -> Iterator[list[_Piece]]:
        """Pack all that still waits; the last sequence is cut at powers of two, which need no padding."""
        last = None
        for sequence in self._fill(0):
            if last:
                yield last
            last = sequence
        while last:
            length = sum(p.stop - p.start for p in last)
            room, part = 1 << (length.bit_length() - 1), []
            while room:
                piece = last[0] if last[0].stop - last[0].start <= room else last[0].cut(np.array([room, 1, room]))
                if piece is last[0]:
                    last = last[1:]
                part.append(piece)
                room -= piece.stop - piece.start
            yield part

    def _fill(self, keep: int) -> Iterator[list[_Piece]]:
        pieces, self._waiting = self._waiting, []
        needs = np.array([p.needs() for p in pieces], float).reshape(-1, 3) / self._full
        left = np.ones(len(pieces), bool)
        total = needs.sum(axis=0)
        count = len(pieces)
        while count > keep:
            free, sequence = np.ones(3), []
            scarce = total / max(total.sum(), 1e-12)
            while count:
                fits = left & (needs <= free + 1e-9).all(axis=1)
                score = np.where(fits, needs @ (scarce * free), -1.0)
                best = int(score.argmax())
                if fits[best]:
                    sequence.append(pieces[best])
                    left[best] = False
                    count -= 1
                    free = free - needs[best]
                    total = total - needs[best]
                    continue
                best = int(np.where(left, needs[:, 0], -1).argmax())
                head = pieces[best].cut(np.rint(free * self._full))
                if head:
                    sequence.append(head)
                    now = np.array(pieces[best].needs()) / self._full
                    total = total - needs[best] + now
                    needs[best] = now
                break
            yield sequence
        self._waiting = [p for p, waits in zip(pieces, left) if waits]


def _pack(ranks: str, limits: Limits, end_id: int, control: bool):
    """Arrow function: (document, text, prompt) to a row for each piece of each sequence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(ranks, control), Packer(limits)
        end = np.array([end_id], "<u4").tobytes()
        first_id = TaskContext.get().partitionId() << 36
        held: dict[int, list] = {}  # row: its document, ids, and ids not yet packed
        rows: list[tuple] = []
        documents: list[pa.Scalar] = []
        row = sequences = 0

        def place(done: Iterator[list[_Piece]]) -> None:
            nonlocal sequences
            for sequence in done:
                offset = 0
                for p in sequence:
                    document, ids, _ = held[p.row]
                    documents.append(document)
                    rows.append((p.start, ids[4 * p.start : 4 * p.stop], len(ids) // 4, first_id + sequences, offset))
                    offset += p.stop - p.start
                    held[p.row][2] -= p.stop - p.start
                    if not held[p.row][2]:
                        del held[p.row]
                sequences += 1

        def out(kind: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            batch = pa.record_batch(
                [pa.array(documents, kind), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["document", "start", "ids", "document_tokens", "sequence_id", "offset"],
            )
            rows.clear()
            documents.clear()
            return batch

        kind = None
        for batch in batches:
            kind = batch.column(0).type
            for at in range(batch.num_rows):
                prompt = batch.column(2)[at].as_py()
                head = encode(prompt) if prompt else b""
                ids = head + encode(batch.column(1)[at].as_py() or "") + end
                held[row] = [batch.column(0)[at], ids, len(ids) // 4]
                place(packer.add(_Piece(row, 0, len(ids) // 4, len(head) // 4)))
                row += 1
                if len(rows) >= 2000:
                    yield out(kind)
        if kind is not None:
            place(packer.finish())
            yield out(kind)

    return run


def pack(
    docs: DataFrame,
    ranks: str,
    text_col: str = "text",
    prompt_col: str | None = None,
    limits: Limits = Limits(),
    end_id: int = 0,
    control: bool = True,
) -> DataFrame:
    """Pack every row's tokens (of the vocabulary in the file ``ranks``), closed by ``end_id``, into sequences within ``limits``.

    Returns one row per piece: ``document`` (a struct of the row's columns
    other than its texts), ``start`` (its first token's place in the document),
    ``ids`` (little-endian unsigned 32-bit numbers), ``document_tokens``,
    ``sequence_id`` and ``offset`` (its place there, without gaps from 0).
    Documents are cut where that fills a sequence.  The tokens of
    ``prompt_col`` come first and bear no loss.  Null and empty texts consist of
    ``end_id`` alone.  A control token spelled out in a text counts as that
    token, or as ordinary text if ``control`` is off.  Equal rows are packed as often as they occur.
    """
    names = [c for c in docs.columns if c not in (text_col, prompt_col)]
    rows = docs.select(
        F.struct(*(docs[c] for c in names)).alias("document") if names else F.struct(F.lit(0).alias("row")).alias("document"),
        docs[text_col].alias("text"),
        (docs[prompt_col] if prompt_col else F.lit(None).cast("string")).alias("prompt"),
    )
    schema = T.StructType([rows.schema["document"]])
    for name, kind in (("start", "long"), ("ids", "binary"), ("document_tokens", "long"), ("sequence_id", "long"), ("offset", "long")):
        schema.add(name, kind)
    return rows.mapInArrow(_pack(ranks, limits, end_id, control), schema)
