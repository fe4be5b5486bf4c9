"""Removes lines that many documents share, such as menus, licences and footers.

How many documents hold a line is kept in an index instead of a table of lines. The
index is cut into shards by a hash of the line. Each shard has a minimal perfect hash,
which gives every line of the shard its own place in two plain arrays: a fingerprint, which
turns lines away that were never indexed, and the count. That takes about nine bytes a line.

Documents probe the arrays; their lines are never joined with one another. The few lines
that make up much of the corpus have an index of their own. Its size is bounded, so every
task has it, and no shard is asked the same thing by all documents. The other lines send their
digest to the shard that holds them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprank.llm.text import text_groups
from shoprank.sources.tables import materialize

SHARD_LINES = 50_000
# Lines with at least this share of all lines are indexed for every task, so there are at most 100,000.
COMMON_SHARE = 1e-5
# Copies of one text are dealt over this many tasks.
_SPREAD = 32
_INDEX_SCHEMA = "shard int, sizes array<int>, bits binary, fingerprints binary, docs binary"


class LineCounts:
    """Document counts of a set of lines, found by minimal perfect hashing.

    Every level is a row of bits. A line takes the bit that its digest points to if no other line
    points there; the others go on to the next level. A line's place is the number of bits set before its own."""

    def __init__(self, sizes: list[int], bits: np.ndarray, fingerprints: np.ndarray, docs: np.ndarray):
        self.sizes, self.bits, self.fingerprints, self.docs = sizes, bits, fingerprints, docs
        self._before = np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits)

    @classmethod
    def build(cls, digests: np.ndarray, docs: np.ndarray) -> LineCounts:
        """From distinct digests, each a pair of unsigned 64-bit numbers, and their counts."""
        sizes, levels, left = [], [], digests
        while len(left):
            sizes.append(64 * (len(left) // 48 + 1))
            slots = _slots(left, len(sizes), sizes[-1])
            taken = np.bincount(slots, minlength=sizes[-1]) == 1
            levels.append(np.packbits(taken, bitorder="little").view(np.uint64))
            left = left[~taken[slots]]
        index = cls(sizes, np.concatenate([*levels, np.empty(0, np.uint64)]), np.zeros(len(digests), np.uint32),
                    np.zeros(len(digests), np.uint32))
        places = index._places(digests)
        index.fingerprints[places] = digests[:, 1].astype(np.uint32)
        index.docs[places] = np.minimum(docs, 2 ** 32 - 1)
        return index

    def _places(self, digests: np.ndarray) -> np.ndarray:
        """Place of each digest, or -1 if it points to no set bit on any level."""
        places, open_, start = np.full(len(digests), -1, np.int64), np.arange(len(digests)), 0
        for level, size in enumerate(self.sizes, 1):
            slots = _slots(digests[open_], level, size) + start
            words, shift = self.bits[slots >> 6], (slots & 63).astype(np.uint64)
            found = (words >> shift) & np.uint64(1) == 1
            below = words[found] & ((np.uint64(1) << shift[found]) - np.uint64(1))
            places[open_[found]] = self._before[slots[found] >> 6] + np.bitwise_count(below)
            open_, start = open_[~found], start + size
        return places

    def lookup(self, digests: np.ndarray) -> np.ndarray:
        """How many documents hold each line; 0 for lines that are not indexed."""
        places = self._places(digests)
        known = places >= 0
        known[known] = self.fingerprints[places[known]] == digests[known, 1].astype(np.uint32)
        return np.where(known, self.docs[places] if len(self.docs) else 0, 0)

    def row(self) -> list:
        return [self.sizes, self.bits.tobytes(), self.fingerprints.tobytes(), self.docs.tobytes()]

    @classmethod
    def of_row(cls, sizes: list[int], bits: bytes, fingerprints: bytes, docs: bytes) -> LineCounts:
        return cls(sizes, np.frombuffer(bits, np.uint64), np.frombuffer(fingerprints, np.uint32),
                   np.frombuffer(docs, np.uint32))


def _slots(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = digests[:, 0] + digests[:, 1] * np.uint64(2 * level + 1)
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(29)) % np.uint64(size)).astype(np.int64)


@dataclass
class LineIndex:
    """`shards` is the written index, one row a shard; `common` counts the most frequent lines."""

    shards: DataFrame
    n_shards: int
    common: LineCounts


def _digests(text: str | None, min_chars: int = 1) -> list[bytes | None]:
    """A digest for each line without outer white space and in lower case (A-Z); None for shorter lines."""
    lines = [line.strip() for line in (text or "").encode().lower().split(b"\n")]
    return [xxhash.xxh3_128_digest(line) if line and (min_chars < 2 or len(line.decode()) >= min_chars) else None
            for line in lines]


def _numbers(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


def _shard(digest: str, shards: int):
    return F.pmod(F.xxhash64(digest), F.lit(shards)).cast("int")


def index_lines(docs: DataFrame, text: str = "text", shard_lines: int = SHARD_LINES,
                common_share: float = COMMON_SHARE) -> LineIndex:
    """Counts the documents that hold each distinct line of `docs` and indexes the counts.

    Lines are compared without white space at their ends and with A-Z in lower case. Blank lines are
    left out; a line counts once a row, however often it stands there."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in text_groups(batches, 0, 20_000_000):
            counts: Counter[bytes] = Counter()
            for value in group.column(0):
                counts.update(set(_digests(value.as_py())))
            counts.pop(None, None)
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                             ["digest", "docs"])

    counted = materialize(docs.select(F.col(text).alias("text")).mapInArrow(count, "digest binary, docs long")
                          .groupBy("digest").agg(F.sum("docs").alias("docs")), "line-counts")
    lines, total = counted.agg(F.count("*"), F.coalesce(F.sum("docs"), F.lit(0))).first()
    shards = max(1, -(-lines // shard_lines))

    def build(shard: tuple, rows: pa.Table) -> pa.Table:
        index = LineCounts.build(_numbers(rows["digest"].to_pylist()), rows["docs"].to_numpy())
        return pa.table([[value] for value in (shard[0].as_py(), *index.row())],
                        schema=pa.schema([("shard", pa.int32()), ("sizes", pa.list_(pa.int32())), ("bits", pa.binary()),
                                          ("fingerprints", pa.binary()), ("docs", pa.binary())]))

    index = materialize(counted.withColumn("shard", _shard("digest", shards)).groupBy("shard")
                        .applyInArrow(build, _INDEX_SCHEMA), "line-index")
    common = counted.where(F.col("docs") >= total * common_share).toArrow()
    return LineIndex(index, shards, LineCounts.build(_numbers(common["digest"].to_pylist()), common["docs"].to_numpy()))


def drop_common_lines(docs: DataFrame, index: LineIndex, key: str = "doc_id", text: str = "text", min_docs: int = 10,
                      min_chars: int = 1) -> DataFrame:
    """For every row of `docs`: its key, `n_lines`, `n_dropped` and `kept`, the text without the
    lines of `min_chars` characters or more that `min_docs` documents of the index hold.

    Null and empty texts are one empty line, which stays. Keys may repeat or be null; other columns are
    left out."""
    common = docs.sparkSession.sparkContext.broadcast(index.common.row())
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.unhex(F.md5(text)).alias("text_digest"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LineCounts.of_row(*common.value)
        for group in text_groups(batches, 0):
            asked = [(owner, digest) for value, owner in zip(group.column(0), group.column(1).to_pylist())
                     for digest in set(_digests(value.as_py(), min_chars)) if digest]
            rest = np.flatnonzero(known.lookup(_numbers([digest for _, digest in asked])) == 0)
            yield pa.RecordBatch.from_arrays([pa.array([asked[i][side] for i in rest], pa.binary()) for side in (0, 1)],
                                             ["text_digest", "digest"])

    def answer(asked: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(asked) or not len(shard):
            return asked.select(["text_digest", "digest"]).slice(0, 0)
        counts = LineCounts.of_row(*(shard[name][0].as_py() for name in ("sizes", "bits", "fingerprints", "docs")))
        return asked.select(["text_digest", "digest"]).filter(
            pa.array(counts.lookup(_numbers(asked["digest"].to_pylist())) >= min_docs))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LineCounts.of_row(*common.value)
        for group in text_groups(batches, 1):
            texts, n_lines, kept = group.column(1).to_pylist(), [], []
            digests = [_digests(text, min_chars) for text in texts]
            flat = [digest for row in digests for digest in row if digest]
            frequent = {flat[i] for i in np.flatnonzero(known.lookup(_numbers(flat)) >= min_docs)}
            for text, row, more in zip(texts, digests, group.column(2).to_pylist()):
                gone = frequent.union(more or ())
                lines = (text or "").split("\n")
                n_lines.append(len(lines))
                kept.append([line for line, digest in zip(lines, row) if digest not in gone])
            yield pa.RecordBatch.from_arrays(
                [group.column(0), pa.array(n_lines, pa.int64()),
                 pa.array([n - len(lines) for n, lines in zip(n_lines, kept)], pa.int64()),
                 pa.array(["\n".join(lines) for lines in kept], pa.string())], ["key", "n_lines", "n_dropped", "kept"])

    asked = (rows.select("text", "text_digest").where("text <> ''")
             .mapInArrow(ask, "text_digest binary, digest binary").withColumn("shard", _shard("digest", index.n_shards)))
    # many rows may have the same text, so each answer goes to several places
    answers = (asked.groupBy("shard").cogroup(index.shards.groupBy("shard"))
               .applyInArrow(answer, "text_digest binary, digest binary")
               .groupBy("text_digest").agg(F.collect_set("digest").alias("frequent"))
               .select("*", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))).alias("part")))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(_SPREAD)).cast("int"))
    kind = rows.schema["key"].dataType.simpleString()
    return (rows.join(answers, ["text_digest", "part"], "left").select("key", "text", "frequent")
            .mapInArrow(drop, f"key {kind}, n_lines long, n_dropped long, kept string").withColumnRenamed("key", key))
