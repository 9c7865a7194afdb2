"""Packing documents into training sequences of several context sizes.

Every document becomes its token ids and an end id. Full windows of the longest context are cut
off first. What is left of a document is routed to the smallest context that holds it. Windows
open with the leftovers of the longest tier; their gaps are filled from the shorter tiers, whole
pieces first, and a piece is cut only where none fits. Then the next tier is packed in its own,
shorter context. Sequences are dealt to step groups of about equal token counts.

All contexts are powers of two and the last few tokens of a task are cut to powers of two as
well, so no sequence needs padding. Each task packs what it scans in groups of bounded size:
there is no shuffle, and a document is never moved.
"""

import heapq
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.tokenizer import TokenizerFile

CONTEXTS = (1024, 512, 256)
GROUP_TOKENS = 4 << 20
STEP_TOKENS = 64 * 1024

PIECES = pa.schema(
    [("doc_id", pa.int64())]
    + [(name, pa.int64()) for name in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "sequence_length", "step_group")]
)
PIECE_COLUMNS = ", ".join(f"{field.name} long" for field in PIECES)


@dataclass(frozen=True, order=True)
class Piece:
    """A run of a document's tokens; pieces sort by length."""

    length: int
    document: int
    start: int

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return Piece(length, self.document, self.start), Piece(self.length - length, self.document, self.start + length)


def fill(room: int, tiers: list[list[Piece]]) -> Iterator[Piece]:
    """Take pieces that fill ``room``: the longest that fits, else a part of the shortest there is."""
    while room and any(tiers):
        for tier in tiers:
            if at := bisect_right(tier, room, key=lambda piece: piece.length):
                piece = tier.pop(at - 1)
                break
        else:
            tier = next(t for t in reversed(tiers) if t)
            piece, rest = tier.pop(0).cut(room)
            insort(next(t for t, limit in _limits(tiers) if rest.length > limit), rest)
        room -= piece.length
        yield piece


def _limits(tiers: list[list[Piece]]) -> list[tuple[list[Piece], int]]:
    """Each tier with the length above which a piece belongs to it."""
    return list(zip(tiers, [*CONTEXTS[len(CONTEXTS) - len(tiers) + 1 :], 0]))


def pack(lengths: list[int]) -> Iterator[tuple[int, list[Piece]]]:
    """Sequences, each with its context size and pieces, for documents of these token counts."""
    longest = CONTEXTS[0]
    tiers: list[list[Piece]] = [[] for _ in CONTEXTS]
    for document, length in enumerate(lengths):
        whole = length - length % longest
        for start in range(0, whole, longest):
            yield longest, [Piece(longest, document, start)]
        if length > whole:
            rest = Piece(length - whole, document, whole)
            next(tier for tier, limit in _limits(tiers) if rest.length > limit).append(rest)
    for tier in tiers:
        tier.sort()
    for k, context in enumerate(CONTEXTS):
        open_ = tiers[k:]
        left = sum(piece.length for tier in open_ for piece in tier)
        last = k == len(CONTEXTS) - 1
        while open_[0] and left >= context:
            first = open_[0].pop()
            yield context, [first, *fill(context - first.length, open_)]
            left -= context
        if not last:  # too few tokens for another window of this size
            tiers[k + 1] = sorted(tiers[k + 1] + [p for piece in tiers[k] for p in _halves(piece, CONTEXTS[k + 1])])
            tiers[k] = []
    rest = tiers[-1]
    left = sum(piece.length for piece in rest)
    while left:
        size = 1 << left.bit_length() - 1
        yield size, list(fill(size, [rest]))
        left -= size


def _halves(piece: Piece, most: int) -> list[Piece]:
    """The piece in parts that a context of ``most`` tokens holds."""
    parts = []
    while piece.length > most:
        part, piece = piece.cut(most)
        parts.append(part)
    return [*parts, piece]


def balance(sizes: list[int]) -> list[int]:
    """A step group for each sequence, so that groups differ by less than one sequence."""
    groups = [(0, g) for g in range(-(-sum(sizes) // STEP_TOKENS))]
    chosen = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        tokens, group = heapq.heappop(groups)
        chosen[i] = group
        heapq.heappush(groups, (tokens + sizes[i], group))
    return chosen


def pack_documents(docs: DataFrame, tokenizer: TokenizerFile, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: the document's ids ``start`` to ``start + length`` lie at ``offset`` in
    sequence ``sequence_id``.

    ``ids_crc32`` is the CRC-32 of the piece's ids as little-endian unsigned 32-bit integers,
    ``doc_tokens`` counts the document's ids with the end id, ``sequence_length`` is the context
    size, and ``step_group`` the training step the sequence is dealt to. Null texts count as empty
    and hold the end id alone. Every row is a document of its own, also if it repeats an id or
    has none. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches):
        encoder = shared.value.encoder()
        sequence = group = TaskContext.get().partitionId() << 32
        names, ids, held = [], [], 0

        def flush():
            nonlocal sequence, group, names, ids, held
            sequences = list(pack([len(x) for x in ids]))
            steps = balance([size for size, _ in sequences])
            rows = []
            for (size, pieces), step in zip(sequences, steps):
                offset = 0
                for p in pieces:
                    tokens = ids[p.document]
                    crc = zlib.crc32(tokens[p.start : p.start + p.length].tobytes())
                    rows.append((names[p.document], p.start, p.length, crc, len(tokens), sequence, offset, size, group + step))
                    offset += p.length
                sequence += 1
            group += max(steps, default=-1) + 1
            names, ids, held = [], [], 0
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=PIECES)

        for batch in batches:
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                names.append(doc_id)
                ids.append(np.append(encoder(text.as_py() or ""), np.uint32(end_id)).astype("<u4"))
                held += len(ids[-1])
                if held >= GROUP_TOKENS:
                    yield flush()
        if ids:
            yield flush()

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(run, PIECE_COLUMNS)
