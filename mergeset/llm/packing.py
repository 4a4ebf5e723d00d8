"""Pack tokenised documents into training sequences of several lengths.

Each task packs the documents it reads, so no token is shuffled. There is a tier
for each context size, and a document goes to the smallest that holds it; one
that is too long for all first fills whole windows of the longest. Each tier packs
sequences of its own length. They open with its own documents, shorter tiers
fill the gaps, and a piece is cut only where none fits. What remains at a
task's end fills sequences whose lengths are powers of two, so that no sequence
needs padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from mergeset.llm.bpe import encoder, vocabulary
from mergeset.llm.jobs import map_batches, read_table
from mergeset.llm.text import runs

#: Tokens of the longest sequences, a power of two.
CONTEXT = 2048
#: Tokens of the shortest tier's sequences, a power of two. The tiers between double in length.
SHORTEST = 256
#: The id that follows each document.
END = 1
#: Sequences that one training step takes together.
STEP = 64

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint, sequence_length bigint, step_id bigint"

#: A part of a document: document number, first token, its ids.
Piece = tuple[int, int, np.ndarray]


class Tiers:
    """Pieces that wait for a sequence, and the context sizes whose sequences they go to.

    ``waiting[b]`` has pieces of more than half of 2**b tokens, up to all of them. The
    tier of that context size packs them; the shortest tier also packs whatever is smaller.
    """

    def __init__(self, shortest: int, longest: int):
        self.sizes = range(shortest.bit_length() - 1, longest.bit_length())
        self.waiting: list[list[Piece]] = [[] for _ in range(longest.bit_length())]
        self.tokens = [0] * longest.bit_length()

    def add(self, piece: Piece) -> None:
        n = len(piece[2])
        if n:
            self.waiting[(n - 1).bit_length()].append(piece)
            self.tokens[(n - 1).bit_length()] += n

    def take(self, room: int, largest: int) -> Piece:
        """A piece for ``room`` tokens: one of the longest that surely fit, else a longer one cut to size.

        Pieces of more than 2**largest tokens stay for their own tier.
        """
        fits = min(room.bit_length() - 1, largest)
        size = next(b for b in (*range(fits, -1, -1), *range(fits + 1, largest + 1)) if self.waiting[b])
        number, start, ids = self.waiting[size].pop()
        self.tokens[size] -= len(ids)
        self.add((number, start + room, ids[room:]))
        return number, start, ids[:room]

    def fill(self, length: int, largest: int) -> list[Piece]:
        """Pieces that together have exactly ``length`` tokens, the longest that fit first."""
        out, room = [], length
        while room:
            out.append(self.take(room, largest))
            room -= len(out[-1][2])
        return out

    def full(self) -> Iterator[list[Piece]]:
        """Sequences of each tier, the longest first, for as long as its own pieces would fill one."""
        for size in reversed(self.sizes):
            own = slice(0 if size == self.sizes[0] else size, size + 1)
            while sum(self.tokens[own]) >= 1 << size:
                yield self.fill(1 << size, size)

    def rest(self) -> Iterator[list[Piece]]:
        """All that still waits, in the longest sequences and then ever shorter powers of two."""
        top = len(self.waiting) - 1
        while left := sum(self.tokens):
            yield self.fill(1 << min(left.bit_length() - 1, top), top)


def step_ids(costs: np.ndarray, size: int) -> np.ndarray:
    """Deal sequences to steps of about ``size`` so that each step costs much the same.

    Sequences go by falling cost to the steps in turn, forwards and then
    backwards.
    """
    steps = -(-len(costs) // size)
    place = np.empty(len(costs), np.int64)
    place[np.argsort(-costs, kind="stable")] = np.arange(len(costs))
    lap, turn = np.divmod(place, max(steps, 1))
    return np.where(lap % 2, steps - 1 - turn, turn)


def pack(docs: DataFrame, rank_file: bytes, context: int = CONTEXT, end: int = END, step: int = STEP, shortest: int = SHORTEST) -> DataFrame:
    """Pieces of all documents (doc_id, text) with their places in sequences, in the columns PIECES.

    A null or empty text is the token ``end`` alone. Repeated rows are packed
    each for itself. ``doc_tokens`` counts ``end``. A sequence's pieces follow
    each other without gaps from offset 0. Its length is that of a tier, from ``shortest``
    to ``context``, or, for the few sequences that end a task's work, any power of two up to
    ``context``. Steps
    hold about ``step`` sequences with similar attention cost, the sum of
    squared piece lengths.

    Read ``docs`` from a table: a task that runs again must get the same rows
    in the same order to number its sequences alike.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        first_id = TaskContext.get().partitionId() << 32
        sequences = steps = 0
        tiers = Tiers(min(shortest, context), context)
        names: dict[int, tuple[int | None, int]] = {}
        numbers = 0

        def placed(filled: list[list[Piece]]) -> list:
            nonlocal sequences, steps
            lengths = np.array([sum(len(piece[2]) for piece in pieces) for pieces in filled])
            costs = np.array([sum(len(piece[2]) ** 2 for piece in pieces) for pieces in filled])
            deal = first_id + steps + step_ids(costs, step)
            rows = []
            for i, pieces in enumerate(filled):
                offset = 0
                for number, start, ids in pieces:
                    doc_id, n = names[number]
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids), n, first_id + sequences + i, offset, int(lengths[i]), int(deal[i])))
                    offset += len(ids)
            sequences += len(filled)
            steps += -(-len(filled) // step)
            return [pa.array(column, pa.int64()) for column in zip(*rows)]

        for rows, texts in runs(batches):
            ids, first = encoder(rank_file).encode(texts)
            ends = first[1:] + np.arange(1, len(first))
            ids = np.insert(ids, first[1:], end).astype("<u4")
            filled = []
            for doc_id, a, b in zip(rows.column("doc_id").to_pylist(), [0, *ends.tolist()], ends.tolist()):
                names[numbers] = (doc_id, b - a)
                whole = (b - a) // context * context
                filled += [[(numbers, at, ids[a + at : a + at + context])] for at in range(0, whole, context)]
                tiers.add((numbers, whole, ids[a + whole : b]))
                numbers += 1
            filled += tiers.full()
            if filled:
                yield placed(filled)
            waiting = {piece[0] for tier in tiers.waiting for piece in tier}
            names = {number: names[number] for number in waiting}
        last = list(tiers.rest())
        if last:
            yield placed(last)

    return map_batches(docs.select("doc_id", "text"), task, PIECES)


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack(read_table(spark, folder, "documents"), vocabulary())
