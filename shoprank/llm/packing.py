"""Packing tokenised documents into training sequences under several limits at once.

A sequence has room for a number of tokens, of segments (pieces of documents)
and of tokens that bear loss, which for instruction data are fewer than all.
Pieces are placed by the dot-product heuristic of vector bin packing: of the
waiting pieces that fit, the next is the one whose demand points most nearly
where the sequence has most room left. When none fits, one is cut to fill the
rest. A sequence that cannot be filled is cut back to a power of two, which needs
no padding.

Each task packs its own documents as they stream by and holds a bounded number of
waiting pieces, so there is no shuffle and no task depends on another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoprank.llm.tokens import task_encoder, tiktoken_parts

_WAITING = 256  # pieces among which the heuristic chooses


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most; `tokens` is a power of two."""

    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048


@dataclass
class Piece:
    """Tokens start .. start + length of document `doc`; those before `prompt` bear no loss."""

    doc: int
    start: int
    length: int
    prompt: int = 0

    def loss(self) -> int:
        return max(0, self.start + self.length - max(self.start, self.prompt))

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc, self.start, length, self.prompt),
                Piece(self.doc, self.start + length, self.length - length, self.prompt))


class Packer:
    """Takes pieces and gives out finished sequences (lists of pieces)."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self.caps = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.waiting: list[Piece] = []
        self.demands = np.zeros((0, 3))

    def add(self, pieces: list[Piece]) -> Iterator[list[Piece]]:
        for piece in pieces:
            while piece.length >= self.limits.tokens and piece.loss() <= self.limits.loss_tokens:
                whole, piece = piece.cut(self.limits.tokens)
                yield [whole]
            if piece.length:
                self._wait(piece)
            while len(self.waiting) > _WAITING:
                yield self._fill()

    def finish(self) -> Iterator[list[Piece]]:
        while self.waiting:
            yield self._fill()

    def _wait(self, piece: Piece) -> None:
        self.waiting.append(piece)
        self.demands = np.vstack([self.demands, np.array([[piece.length, 1, piece.loss()]]) / self.caps])

    def _take(self, i: int) -> Piece:
        self.demands = np.delete(self.demands, i, axis=0)
        return self.waiting.pop(i)

    def _fill(self) -> list[Piece]:
        chosen: list[Piece] = []
        room = self.caps.copy()
        while self.waiting and room[0] and room[1]:
            share = room / self.caps
            fits = (self.demands <= share + 1e-9).all(axis=1)
            if fits.any():
                piece = self._take(int(np.where(fits, self.demands @ share, -1).argmax()))
            else:
                i = int((self.demands @ share).argmax())
                # as many tokens as fit before the loss runs out; those of the prompt bear none
                free = max(0, self.waiting[i].prompt - self.waiting[i].start)
                length = int(min(room[0], free + room[2], self.waiting[i].length))
                if not length:
                    break
                piece, rest = self._take(i).cut(length)
                if rest.length:
                    self._wait(rest)
            chosen.append(piece)
            room -= [piece.length, 1, piece.loss()]
        total = int(self.caps[0] - room[0])
        extra = total - (1 << (total.bit_length() - 1))
        while extra:  # back to a power of two
            piece = chosen.pop()
            keep = max(0, piece.length - extra)
            kept, rest = piece.cut(keep)
            extra -= rest.length
            if keep:
                chosen.append(kept)
            self._wait(rest)
        return chosen


PIECE_COLUMNS = ("start", "length", "doc_tokens", "sequence_id", "offset")


def pack_documents(docs: DataFrame, ranks_path: str, end_id: int, text: str = "text", key: str = "doc_id",
                   prompt: str | None = None, limits: Limits = Limits()) -> DataFrame:
    """One row per piece: `key`, start, length, doc_tokens (with the closing `end_id`),
    sequence_id, offset (the piece's place in its sequence) and ids, the piece's tokens
    as little-endian unsigned 32-bit numbers.

    Every token lies in exactly one piece. Null and empty texts consist of the
    end token. `prompt` names a column with the number of leading tokens that
    bear no loss (null: 0). Sequences are full or have a length of a power of two.
    """
    if limits.tokens & (limits.tokens - 1) or min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("limits must be positive, and that of tokens a power of two")
    content = docs.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = task_encoder(content.value, tiktoken_parts), Packer(limits)
        first = TaskContext.get().partitionId() << 36
        held: dict[int, list] = {}  # number in the task -> key, ids, tokens not given out yet
        made = count = 0

        def rows(sequences: Iterator[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal made
            out: list[tuple] = []
            size = 0
            for sequence in sequences:
                offset = 0
                for piece in sequence:
                    entry = held[piece.doc]
                    ids = entry[1][4 * piece.start:4 * (piece.start + piece.length)]
                    out.append((entry[0], piece.start, piece.length, len(entry[1]) // 4, first + made, offset, ids))
                    offset += piece.length
                    entry[2] -= piece.length
                    if not entry[2]:
                        del held[piece.doc]
                made += 1
                size += offset
                if size > 1 << 21:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
                    out, size = [], 0
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

        for batch in batches:
            keys, prompts = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            texts = batch.column(1)
            for at in range(0, len(keys), 512):
                pieces = []
                for i, ids in enumerate(encoder.encode(texts.slice(at, 512).to_pylist()), at):
                    ids += end
                    held[count] = [keys[i], ids, len(ids) // 4]
                    pieces.append(Piece(count, 0, len(ids) // 4, prompts[i]))
                    count += 1
                yield from rows(packer.add(pieces))
        yield from rows(packer.finish())

    asked = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                        F.coalesce(F.col(prompt), F.lit(0)).cast("long").alias("prompt") if prompt
                        else F.lit(0).cast("long").alias("prompt"))
    names = ["key", *PIECE_COLUMNS, "ids"]
    types = [pa.string() if asked.schema["key"].dataType.simpleString() == "string" else pa.int64(),
             *[pa.int64()] * 5, pa.binary()]
    schema = StructType([StructField("key", asked.schema["key"].dataType if types[0] == pa.string() else LongType()),
                         *[StructField(c, LongType()) for c in PIECE_COLUMNS]]).add("ids", "binary")
    return asked.mapInArrow(pack, schema).withColumnRenamed("key", key)
