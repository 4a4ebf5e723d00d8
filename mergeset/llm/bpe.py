"""Byte-level BPE for whole batches of texts.

Texts are cut into pre-tokens with arrays of code point classes instead of a
regular expression. Equal pre-tokens of a batch are merged once, and their ids
stay in a cache of bounded size, so that most words cost one lookup.
"""

from __future__ import annotations

import base64
import hashlib
import os
import sys
import unicodedata
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mergeset.llm.jobs import annotate, read_table
from mergeset.llm.text import Spans, Texts, row_sums

LETTER, NUMBER, SPACE, OTHER = range(4)
#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: What may follow an apostrophe in a pre-token of its own.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Longest pre-token, in bytes, that is merged together with others.
SHORT = 32
#: Marks the absence of an id or a rank; ids of a vocabulary are smaller.
NONE = 0xFFFF
#: Pre-tokens held by a worker in each of the cache's two generations.
CACHE = 300_000


@lru_cache(maxsize=1)
def classes() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for every code point."""
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for point in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(point))[0]
        if kind in "LN":
            table[point] = LETTER if kind == "L" else NUMBER
    table[WHITE_SPACE] = SPACE
    return table


def code_points(data: np.ndarray, leads: np.ndarray) -> np.ndarray:
    """The code points of valid UTF-8 bytes whose characters begin at ``leads``."""
    head = data[leads]
    points = head.astype(np.uint32)
    for length, low, mask in ((2, 0xC0, 0x1F), (3, 0xE0, 0x0F), (4, 0xF0, 0x07)):
        here = np.flatnonzero((head >= low) & (head < (0xE0, 0xF0, 0x100)[length - 2]))
        value = (head[here] & mask).astype(np.uint32)
        for k in range(1, length):
            value = (value << np.uint32(6)) | (data[leads[here] + k] & 0x3F)
        points[here] = value
    return points


def pre_tokens(texts: Texts) -> Spans:
    """Cut each text as the split pattern of the vocabulary does.

    A pre-token is a run of letters, numbers or other signs, with one blank
    before it if there is one; white space up to that blank; or an apostrophe
    with one of ENDINGS. Read as an automaton, each character's transition
    forgets all but the character before it. The scan that composes the
    transitions is therefore over after one step: a bound depends on the
    classes of neighbours alone.
    """
    data = texts.data
    leads = np.flatnonzero((data & 0xC0) != 0x80)
    n = len(leads)
    if not n:
        return Spans(texts, leads, leads, np.zeros(len(texts) + 1, np.int64))
    points = code_points(data, leads)
    kind = classes()[points]
    row_first = np.searchsorted(leads, texts.bounds)
    heads = row_first[:-1][row_first[:-1] < row_first[1:]]
    is_head = np.zeros(n + 4, bool)
    is_head[heads] = True
    is_head[n:] = True
    space = kind == SPACE
    start = np.ones(n, bool)
    after_space = space[:-1]
    # a run of white space is one piece but for its last character, if a word follows in the same text
    last_of_run = np.append(~space[1:], False) & ~is_head[1 : n + 1]
    start[1:] = np.where(space[1:], ~after_space | last_of_run[1:], np.where(after_space, points[:-1] != 32, kind[1:] != kind[:-1]))
    start[heads] = True
    marks = np.flatnonzero((points == 39) & start)
    padded = np.append(points, np.zeros(3, np.uint32))
    for ending in ENDINGS:
        fits = np.ones(len(marks), bool)
        for k, letter in enumerate(ending, 1):
            fits &= (padded[marks + k] == ord(letter)) & ~is_head[marks + k]
        start[marks[fits] + 1] = False
        after = marks[fits] + len(ending) + 1
        start[after[after < n]] = True
    starts = leads[start]
    return Spans(texts, starts, np.append(starts[1:], len(data)), np.searchsorted(starts, texts.bounds))


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Join neighbours of the lowest rank, leftmost first, until none is in the vocabulary."""
    end = len(piece)
    following = list(range(1, end + 1))
    before = list(range(-1, end - 1))
    queue = [(ranks[pair], i, i + 2) for i in range(end - 1) if (pair := piece[i : i + 2]) in ranks]
    heapify(queue)
    while queue:
        _, i, to = heappop(queue)
        middle = following[i]
        if middle < 0 or middle >= end or following[middle] != to:
            continue  # one of the two has been joined with another neighbour since
        following[i], following[middle] = to, -1
        if to < end:
            before[to] = i
            if (rank := ranks.get(piece[i : following[to]])) is not None:
                heappush(queue, (rank, i, following[to]))
        if (left := before[i]) >= 0 and (rank := ranks.get(piece[left:to])) is not None:
            heappush(queue, (rank, left, to))
    ids, i = [], 0
    while i < end:
        ids.append(ranks[piece[i : following[i]]])
        i = following[i]
    return ids


class Encoder:
    """Encodes and decodes with the ranks of one vocabulary file."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_ends = np.cumsum([len(token) for token in tokens])
        self.byte_ids = np.array([self.ranks[bytes([value])] for value in range(256)], np.uint32)
        pairs = {
            self.ranks[token[:cut]] << 16 | self.ranks[token[cut:]]: rank
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in self.ranks and token[cut:] in self.ranks
        }
        self.pairs = np.array(sorted(pairs), np.uint32)
        self.joined = np.array([pairs[pair] for pair in self.pairs.tolist()], np.uint32)
        self.recent: dict[int, bytes] = {}
        self.older: dict[int, bytes] = {}

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows side by side, and where each row's ids begin."""
        pieces = pre_tokens(texts)
        keys, place, number = np.unique(pieces.hashes(), return_index=True, return_inverse=True)
        keys = keys.tolist()
        coded = list(map(self.recent.get, keys))
        unknown = []
        for i in [i for i, ids in enumerate(coded) if ids is None]:
            coded[i] = self.older.get(keys[i])
            if coded[i] is None:
                unknown.append(i)
            else:
                self.recent[keys[i]] = coded[i]
        at = place[unknown]
        for i, ids in zip(unknown, self.merge_pieces(texts.data, pieces.starts[at], pieces.ends[at])):
            coded[i] = self.recent[keys[i]] = ids
        if len(self.recent) > CACHE:
            self.older, self.recent = self.recent, {}
        lengths = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        ids = gather(np.frombuffer(b"".join(coded), np.uint32), np.cumsum(lengths), number)
        return ids, np.concatenate([[0], np.cumsum(row_sums(lengths[number], pieces.first))])

    def merge_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The ids of each byte range; short ones take their merge steps together."""
        lengths = ends - starts
        out = [b""] * len(starts)
        for low, width in ((0, 8), (8, 16), (16, SHORT)):
            chosen = np.flatnonzero((lengths > low) & (lengths <= width))
            if len(chosen):
                inside = np.arange(width) < lengths[chosen, None]
                ids = np.where(inside, self.byte_ids[data[np.minimum(starts[chosen, None] + np.arange(width), len(data) - 1)]], np.uint32(NONE))
                ids = self.merge_rows(ids)
                n = np.cumsum((ids != NONE).sum(axis=1) * 4).tolist()
                flat = ids[ids != NONE].tobytes()
                for i, a, b in zip(chosen.tolist(), [0, *n], n):
                    out[i] = flat[a:b]
        for i in np.flatnonzero(lengths > SHORT).tolist():
            out[i] = np.array(merge(data[starts[i] : ends[i]].tobytes(), self.ranks), np.uint32).tobytes()
        return out

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that two ids join to, which is also the rank of their join; NONE if there is none."""
        pair = (left << np.uint32(16)) | right
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[place] == pair, self.joined[place], np.uint32(NONE))

    def merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Do in every row what :func:`merge` does with one piece; rows end in NONE."""
        done = ids.copy()
        live = np.arange(len(ids))
        ranks = np.full_like(ids, NONE)
        ranks[:, :-1] = self.rank(ids[:, :-1], ids[:, 1:])
        columns = np.arange(ids.shape[1])
        while True:
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(live)), at]
            more = lowest != NONE
            done[live[~more]] = ids[~more]
            if not more.any():
                return done
            live, ids, ranks, at = live[more], ids[more], ranks[more], at[more]
            rows = np.arange(len(live))
            ids[rows, at] = lowest[more]
            source = np.minimum(columns + (columns > at[:, None]), len(columns) - 1)
            ids, ranks = np.take_along_axis(ids, source, axis=1), np.take_along_axis(ranks, source, axis=1)
            ids[:, -1] = ranks[:, -1] = NONE
            ranks[rows, at] = self.rank(ids[rows, at], ids[rows, np.minimum(at + 1, len(columns) - 1)])
            left = np.flatnonzero(at > 0)
            ranks[left, at[left] - 1] = self.rank(ids[left, at[left] - 1], ids[left, at[left]])

    def decode(self, ids: np.ndarray, first: np.ndarray) -> Texts:
        """The bytes that the ids of each row stand for."""
        lengths = np.diff(self.token_ends, prepend=0)[ids]
        return Texts(gather(self.token_bytes, self.token_ends, ids), np.concatenate([[0], np.cumsum(row_sums(lengths, first))]))


def gather(values: np.ndarray, ends: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Join the chosen groups of ``values``; group g ends at ends[g] and begins where g - 1 ends."""
    lengths = np.diff(ends, prepend=0)[chosen]
    to = np.cumsum(lengths)
    return values[np.repeat(ends[chosen] - to, lengths) + np.arange(to[-1] if len(to) else 0)]


@lru_cache(maxsize=2)
def encoder(rank_file: bytes) -> Encoder:
    """One encoder for each vocabulary and worker; its cache outlives a task."""
    return Encoder(rank_file)


def vocabulary(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> bytes:
    """Content of a rank file, read where the job is set up and sent with it.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, rank_file: bytes, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and a struct with the array ``ids``; a null text has no ids."""

    def encode(rows: pa.RecordBatch, texts: Texts) -> list:
        ids, first = encoder(rank_file).encode(texts)
        return [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids.astype(np.int32)))]

    return annotate(docs, encode, "ids array<int>", keep)


def encoding_report(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the number of its ids and digests of the ids and of the text decoded from them."""
    rank_file = vocabulary()

    def digest(rows: pa.RecordBatch, texts: Texts) -> list:
        ids, first = encoder(rank_file).encode(texts)
        decoded = encoder(rank_file).decode(ids, first)
        sha256 = lambda values, ends: [hashlib.sha256(values[a:b]).hexdigest() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        return [np.diff(first), sha256(ids.astype("<u4"), first), sha256(decoded.data, decoded.bounds)]

    coded = annotate(read_table(spark, folder, "documents"), digest, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    return coded.select("doc_id", "found.*")
