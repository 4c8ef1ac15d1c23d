"""SentencePiece encoding and decoding with the n best segmentations of each text.

Pieces never join a letter with another kind of character, so a text falls into
short stretches whose lattices are independent.  In each one a forward Viterbi
pass gives the best score of every prefix.  That is the exact remaining cost of
a path built from the end, so an A* search backwards yields segmentations in
order of score and visits no others.  Each stretch is solved once per worker.

Scores add up along a segmentation, so they have to be log-probabilities.  A BPE
model holds merge ranks instead; ``piece_scores`` takes its pieces' probabilities
from the texts.
"""

from __future__ import annotations

import re
import struct
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heappop, heappush, nsmallest
from itertools import chain
from math import inf

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

_STRETCH = re.compile(r" *(?:[^\W\d_²]+|(?:[^\w ]|[\d_²])+)| +")
# Score of a byte that stands for part of a character without a piece.
BYTE_SCORE = -1e6


def _joined(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> bytes:
    """The runs of ``values`` with these starts and sizes, one after another."""
    ahead = np.cumsum(sizes) - sizes
    return values[np.arange(sizes.sum()) + np.repeat(starts - ahead, sizes)].tobytes()


class _Stretches(dict):
    """Row of each remembered stretch in arrays of its best score, the second best one's loss, and its ids.

    Arrays take the least memory, and a whole text is looked up in them at
    once.  Stretches are taken over from ``older`` ones where those have them.
    """

    def __init__(self, solve: Callable[[str], tuple[float, float, list[int]]], older: _Stretches | None = None):
        super().__init__()
        self._solve, self.older = solve, older
        self._losses, self._scores, self._ids, self._stops = array("d"), array("d"), array("I"), array("q", [0])

    def __missing__(self, text: str) -> int:
        row = None if self.older is None else self.older.get(text)
        loss, score, ids = self._solve(text) if row is None else self.older.row(row)
        self._losses.append(loss)
        self._scores.append(score)
        self._ids.extend(ids)
        self._stops.append(len(self._ids))
        self[text] = len(self._scores) - 1
        return self[text]

    def row(self, row: int) -> tuple[float, float, array]:
        """Loss, score and ids of one row."""
        return self._losses[row], self._scores[row], self._ids[self._stops[row] : self._stops[row + 1]]

    def find(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray, bytes, np.ndarray]:
        """Losses and scores of ``stretches``, all their ids, and each one's number of ids."""
        rows = np.fromiter(map(self.__getitem__, stretches), np.int64, len(stretches))
        stops = np.frombuffer(self._stops, np.int64)
        starts = stops[rows]
        sizes = stops[rows + 1] - starts
        ids = _joined(np.frombuffer(self._ids, "<u4"), starts, sizes)
        return np.frombuffer(self._losses)[rows], np.frombuffer(self._scores)[rows], ids, sizes


class Segmenter:
    """Encode and decode with a SentencePiece model that has byte pieces; scores add up along a segmentation.

    ``scores`` are those of ``piece_scores``; without them the model's own count.
    """

    def __init__(self, model: str, scores: bytes | None = None, limit: int = 700_000):
        vocabulary = sentencepiece.SentencePieceProcessor(model_file=model)
        texts = [b""] * vocabulary.get_piece_size()
        given = None if scores is None else np.frombuffer(scores, "<f8").tolist()
        # Tree of the pieces by character: score and id of the piece that ends there (no id if none does), and what follows.
        self._pieces: dict[str, list] = {}
        self._bytes = {}
        for piece in range(vocabulary.get_piece_size()):
            name = vocabulary.id_to_piece(piece).replace("▁", " ")
            if vocabulary.is_byte(piece):
                self._bytes[int(name[3:5], 16)] = piece
                texts[piece] = bytes([int(name[3:5], 16)])
            elif not (vocabulary.is_control(piece) or vocabulary.is_unknown(piece) or vocabulary.is_unused(piece)):
                if not _STRETCH.fullmatch(name):
                    raise ValueError(f"piece {name!r} spans two kinds of characters")
                # Pieces that the user of the model added have no score of their own; they rank last.
                own = max(vocabulary.get_score(piece), -float(len(texts)))
                following = self._pieces
                for letter in name:
                    node = following.setdefault(letter, [0.0, None, {}])
                    following = node[2]
                node[:2] = given[piece] if given else own, piece
                texts[piece] = name.encode()
        for letter, node in self._pieces.items():
            if node[1] is None:
                node[:2] = self._spelled(letter)
        self._text = np.frombuffer(b"".join(texts), np.uint8)
        self._sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._limit, self._known = limit, _Stretches(self.best)
        self._options = lru_cache(50_000)(self.stretch)

    def _spelled(self, letter: str) -> tuple[float, tuple[int, ...]]:
        """Score and ids of the bytes of a character without a piece."""
        raw = letter.encode()
        return BYTE_SCORE * len(raw), tuple(self._bytes[b] for b in raw)

    def _lattice(self, text: str) -> list[list[tuple]]:
        """Per position the pieces that end there: best score up to it, start, own score and id (or ids of bytes)."""
        first, size = self._pieces, len(text)
        arcs: list[list] = [[] for _ in range(size + 1)]
        so_far = 0.0
        for start in range(size):
            node, end = first.get(text[start]) or [*self._spelled(text[start]), {}], start
            while node:
                score, piece, following = node
                end += 1
                if piece is not None:
                    arcs[end].append((so_far + score, start, score, piece))
                node = following.get(text[end]) if end < size else None
            here = arcs[start + 1]
            so_far = here[0][0] if len(here) == 1 else max(here)[0]
        return arcs

    def best(self, text: str) -> tuple[float, float, list[int]]:
        """What the second best segmentation of a stretch loses, and score and ids of the best.

        Each position keeps its best piece and the score of the second best.
        The first branch left out on the way back then tells the second best
        score without its path.
        """
        first, size = self._pieces, len(text)
        top, other, last = [0.0] + [-inf] * size, [-inf] * (size + 1), [None] * (size + 1)
        for start in range(size):
            so_far = top[start]
            node, end = first.get(text[start]) or [*self._spelled(text[start]), {}], start
            while node:
                score, piece, following = node
                end += 1
                if piece is not None:
                    total = so_far + score
                    if total >= top[end]:
                        other[end], top[end], last[end] = top[end], total, (start, score, piece)
                    elif total > other[end]:
                        other[end] = total
                node = following.get(text[end]) if end < size else None
        at, done, second, path = size, 0.0, -inf, []
        while at:
            second = max(second, other[at] + done)
            at, score, piece = last[at]
            done += score
            path.append(piece)
        ids: list[int] = []
        for piece in reversed(path):
            ids.extend(piece) if type(piece) is tuple else ids.append(piece)
        return done - second, done, ids

    def stretch(self, text: str, n: int) -> tuple[tuple[float, bytes], ...]:
        """The ``n`` best segmentations of one stretch, with their scores, best first."""
        arcs, size = self._lattice(text), len(text)
        out: list[tuple[float, bytes]] = []
        heap = [(-max(arcs[size])[0] if size else 0.0, size, 0.0, ())]
        while heap:
            total, at, done, path = heappop(heap)
            while at:  # the best arc keeps the total, so only the others have to wait in the heap
                here = arcs[at]
                take = max(here)
                for arc in here:
                    if arc is not take:
                        heappush(heap, (-(arc[0] + done), arc[1], arc[2] + done, (arc[3], path)))
                at, done, path = take[1], done + take[2], (take[3], path)
            ids: list[int] = []
            while path:
                piece, path = path
                ids.extend(piece) if type(piece) is tuple else ids.append(piece)
            out.append((-total, struct.pack(f"<{len(ids)}I", *ids)))
            if len(out) == n:
                break
        return tuple(out)

    def encode(self, text: str, n: int = 1) -> list[tuple[float, bytes]]:
        """The ``n`` best segmentations of ``text``, as scores and little-endian unsigned 32-bit ids, best first."""
        if 2 * len(self._known) >= self._limit:  # those not asked for since the last time go
            self._known.older = None
            self._known = _Stretches(self.best, self._known)
        stretches = _STRETCH.findall(f" {text}" if text else "")
        losses, scores, best, sizes = self._known.find(stretches)
        first = float(scores.sum())
        out = [(first, best)]
        if n > 1 and stretches:
            # A runner-up changes at most n - 1 stretches, and only those where that costs least.
            mixes: list[tuple[float, tuple]] = [(0.0, ())]
            for k in np.argsort(losses, kind="stable")[: n - 1].tolist():
                options = [(float(scores[k]) - score, ((k, ids),)) for score, ids in self._options(stretches[k], n)]
                mixes = nsmallest(n, ((a + b, x + y) for a, x in mixes for b, y in options))
            stops = np.cumsum(4 * sizes)
            for loss, changes in mixes[1:]:
                ids, at = [], 0
                for k, other in sorted(changes):
                    ids += [best[at : stops[k] - 4 * sizes[k]], other]
                    at = stops[k]
                out.append((first - loss, b"".join([*ids, best[at:]])))
        return out

    def decode(self, ids: bytes) -> str:
        """The text of a segmentation."""
        pieces = np.frombuffer(ids, "<u4")
        return _joined(self._text, self._starts[pieces], self._sizes[pieces])[1:].decode(errors="replace")


@lru_cache(maxsize=2)
def segmenter(model: str, scores: bytes | None = None) -> Segmenter:
    """The worker's segmenter for a model file and scores."""
    return Segmenter(model, scores)


def piece_scores(model: str, docs: DataFrame, text_col: str = "text", limit: int = 200_000) -> bytes:
    """Log-probability of each piece by its share of the model's own encoding of all texts, as little-endian doubles.

    One is added to each count, so pieces that no text has stay possible.
    """
    size = sentencepiece.SentencePieceProcessor(model_file=model).get_piece_size()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(model, "rb") as file:
            settings = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        settings.normalizer_spec.add_dummy_prefix = False  # the space before a text is in its first stretch
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=settings.SerializeToString())
        totals, stretches = np.zeros(size, np.int64), Counter()

        def add() -> None:
            ids = vocabulary.encode(list(stretches), num_threads=1)
            times = np.repeat(np.fromiter(stretches.values(), np.int64), list(map(len, ids)))
            np.add.at(totals, np.fromiter(chain.from_iterable(ids), np.int64), times)
            stretches.clear()

        for batch in batches:
            for text in batch.column(0).to_pylist():
                stretches.update(_STRETCH.findall(f" {text}" if text else ""))
                if len(stretches) > limit:
                    add()
        add()
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"piece": used, "n": totals[used]})

    counts = np.ones(size)
    for piece, n in docs.select(text_col).mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n")).collect():
        counts[piece] += n
    return np.log(counts / counts.sum()).astype("<f8").tobytes()


def encoded(model: str, text: Column, n: int = 1, scores: bytes | None = None) -> Column:
    """Column of the ``n`` best segmentations: array of (score, ids), ids as little-endian unsigned 32-bit numbers.

    A null text gives null; an empty one has a single segmentation without ids.
    """

    @F.pandas_udf("array<struct<score: double, ids: binary>>")
    def encode(texts: pd.Series) -> pd.Series:
        of = segmenter(model, scores).encode
        return pd.Series([None if t is None else [{"score": s, "ids": i} for s, i in of(t, n)] for t in texts])

    return encode(text)


def decoded(model: str, ids: Column) -> Column:
    """Column of the texts that ``ids`` stand for; null for null."""

    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        return pd.Series([None if i is None else segmenter(model).decode(i) for i in column], dtype=object)

    return decode(ids)


def segmented(model: str, text: Column, scores: bytes | None = None, n: int = 2) -> Column:
    """Column (score, ids, lead, exact, others) of the best segmentation and the ``n`` - 1 next best, two at least.

    ``lead`` is its score less the second best one's, null if there is no other;
    ``exact`` tells whether the ids decode to the text.  ``others`` are the next
    best with their score, ids and ``exact``, best first.  Null for a null text.
    """

    @F.pandas_udf("struct<score: double, ids: binary, lead: double, exact: boolean, others: array<struct<score: double, ids: binary, exact: boolean>>>")
    def segment(texts: pd.Series) -> pd.DataFrame:
        known, rows = segmenter(model, scores), []
        for t in texts:
            if t is None:
                rows.append((None,) * 5)
                continue
            (score, ids), *others = known.encode(t, max(n, 2))
            found = [{"score": s, "ids": i, "exact": known.decode(i) == t} for s, i in others]
            rows.append((score, ids, score - others[0][0] if others else None, known.decode(ids) == t, found))
        return pd.DataFrame(rows, columns=["score", "ids", "lead", "exact", "others"])

    return segment(text)
