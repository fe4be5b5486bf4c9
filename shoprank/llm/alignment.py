"""Aligns the tokens of two tokenizers over a corpus and counts which of them go together.

Both tokenizers cut the same bytes, a space and the text. Where a token of each ends at the same
byte, a group ends. Two tokens are linked where their bytes overlap.

Neither tokenizer joins a letter or sign with a space after it, so texts are cut there, and each
distinct stretch between cuts is aligned once: token lists are flattened with the numbers of their
stretches, running sums of token lengths give the byte where each token ends, and a hash join on
(stretch, end) brings both sides together. Documents are then put together from their stretches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoprank.llm.text import text_groups
from shoprank.llm.tokens import parse_ranks, tiktoken_parts

# Pairs with at least this share of all linked pairs of documents are sent to every task: 200,000 at most.
COMMON_SHARE = 5e-6
_CUT = re.compile(r"(?<=\S) ")
# white space before a space: texts with one of these cannot be cut at every space
_PAIRS = [chr(c) + " " for c in (*range(9, 14), *range(28, 33), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
                                 0x202F, 0x205F, 0x3000)]
_CACHED = 500_000
_ALIGNED = "n_a long, n_b long, n_groups long, n_links long, links array<struct<a:int,b:int,n:int>>, groups string"


class RankedTokens:
    """Byte-level BPE by a .tiktoken rank file."""

    def __init__(self, content: bytes):
        ranks = parse_ranks(content)
        self._encode = tiktoken_parts(ranks)
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, stretches: list[str]) -> tuple[pa.ListArray, np.ndarray]:
        """Token ids of each stretch with a space before it, and the length of each token."""
        found = self._encode([" " + stretch for stretch in stretches])
        ids = np.frombuffer(b"".join(found), np.uint32).astype(np.int32)
        return _lists(ids, [len(row) // 4 for row in found]), self.sizes[ids]


class PieceTokens:
    """SentencePiece BPE with byte fallback. The library itself adds the space before a text."""

    def __init__(self, content: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._space = self._model.piece_to_id("▁")  # the library adds none to an empty text
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        self.sizes = np.array([1 if self._model.is_byte(i) else len(piece.replace("▁", " ").encode())
                               for i, piece in enumerate(pieces)])
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("pieces with a space after a letter cannot be aligned by stretches")

    def encode(self, stretches: list[str]) -> tuple[pa.ListArray, np.ndarray]:
        rows = [row or [self._space] for row in self._model.encode(stretches, num_threads=1)]
        ids = np.fromiter(chain.from_iterable(rows), np.int32)
        return _lists(ids, list(map(len, rows))), self.sizes[ids]


def _stretches(text: str) -> list[str]:
    """A text cut at every space that follows another sign. The stretches don't hold these spaces."""
    if text[0] == " " or any(pair in text for pair in _PAIRS):
        return _CUT.split(text)
    return text.split(" ")


def _lists(values: np.ndarray | pa.Array, sizes: list[int] | np.ndarray) -> pa.ListArray:
    ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), values if isinstance(values, pa.Array) else pa.array(values))


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


class Aligner:
    """Aligned stretches, kept for the texts that follow."""

    def __init__(self, ranks: bytes, pieces: bytes):
        self._sides = RankedTokens(ranks), PieceTokens(pieces)
        self._clear()

    def _clear(self) -> None:
        self._numbers: dict[str, int] = {}
        self._groups: list[str] = []
        # tokens of A, tokens of B and groups of each stretch; whether both spell its bytes; its links
        self._counts, self._exact = np.zeros((0, 3), np.int64), np.zeros(0, bool)
        self._link_sizes, self._links = np.zeros(0, np.int64), np.zeros((0, 2), np.int32)

    def _ends(self, side: int, stretches: list[str]) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        """Every token with its stretch and the byte where it ends; tokens and bytes of the stretches."""
        ids, sizes = self._sides[side].encode(stretches)
        parents = pc.list_parent_indices(ids)
        so_far = pc.cumulative_sum(pa.array(sizes)).to_numpy()
        counts = pc.list_value_length(ids).to_numpy()
        last = np.append(0, so_far)[np.cumsum(counts)]
        before = np.append(0, last[:-1])
        ends = so_far - before[parents.to_numpy()]
        name = "ab"[side]
        return pa.table({"stretch": parents, "end": pa.array(ends), name: pc.list_flatten(ids)}), counts, last - before

    def _add(self, stretches: list[str]) -> None:
        a, n_a, bytes_a = self._ends(0, stretches)
        b, n_b, bytes_b = self._ends(1, stretches)
        sizes = np.array([len(stretch.encode()) + 1 for stretch in stretches])
        exact = (bytes_a == sizes) & (bytes_b == sizes)
        joined = a.join(b, ["stretch", "end"], join_type="full outer", use_threads=False)
        joined = (joined.filter(pa.array(exact[joined["stretch"].to_numpy()]))
                  .sort_by([("stretch", "ascending"), ("end", "ascending")]))
        stretch = joined["stretch"].to_numpy()
        both = pc.and_(pc.is_valid(joined["a"]), pc.is_valid(joined["b"])).to_numpy()
        # up to each end reach the token that ends there and the one that ends next on the other side
        links = np.column_stack([pc.fill_null_backward(joined[side]).to_numpy() for side in "ab"])
        n_groups = np.bincount(stretch[both], minlength=len(stretches))
        self._groups += self._written(joined, both, n_groups)
        self._numbers.update(zip(stretches, range(len(self._numbers), len(self._numbers) + len(stretches))))
        self._counts = np.concatenate([self._counts, np.column_stack([n_a, n_b, n_groups])])
        self._exact = np.append(self._exact, exact)
        self._link_sizes = np.append(self._link_sizes, np.bincount(stretch, minlength=len(stretches)))
        self._links = np.concatenate([self._links, links.astype(np.int32)])

    @staticmethod
    def _written(joined: pa.Table, both: np.ndarray, n_groups: np.ndarray) -> list[str]:
        """The groups of each stretch, as in `1,2|3;4|5,6`."""
        ends = np.append(0, np.flatnonzero(both) + 1)
        groups = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        sides = []
        for side in "ab":
            ids = joined[side].combine_chunks()[:len(groups)]
            there = pc.is_valid(ids)
            sizes = np.bincount(groups[there.to_numpy(zero_copy_only=False)], minlength=len(ends) - 1)
            sides.append(pc.binary_join(_lists(pc.cast(ids.drop_null(), pa.string()), sizes), ","))
        written = pc.binary_join_element_wise(*sides, "|")
        return pc.binary_join(_lists(written, n_groups), ";").to_pylist()

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """The columns of `_ALIGNED` for each text."""
        if len(self._numbers) > _CACHED:
            self._clear()
        rows = [_stretches(text) if text else [] for text in texts]
        if unknown := list(set().union(*rows).difference(self._numbers)):
            self._add(unknown)
        numbers = [list(map(self._numbers.__getitem__, row)) for row in rows]
        flat = np.fromiter(chain.from_iterable(numbers), np.int64)
        document = np.repeat(np.arange(len(rows)), list(map(len, rows)))
        exact = np.bincount(document[~self._exact[flat]], minlength=len(rows)) == 0
        flat, document = flat[exact[document]], document[exact[document]]
        totals = [np.bincount(document, column, len(rows)).astype(np.int64)
                  for column in (*self._counts[flat].T, self._link_sizes[flat])]

        # each document's distinct stretches with their number, then their links
        pairs, times = np.unique(document << 32 | flat, return_counts=True)
        flat, document = pairs & 0xFFFFFFFF, pairs >> 32
        sizes = self._link_sizes[flat]
        at = np.arange(sizes.sum()) + np.repeat(_starts(self._link_sizes)[flat] - _starts(sizes), sizes)
        links = (pa.table({"document": np.repeat(document, sizes), "a": self._links[at, 0], "b": self._links[at, 1],
                           "n": np.repeat(times, sizes).astype(np.int32)})
                 .group_by(["document", "a", "b"], use_threads=False).aggregate([("n", "sum")]).sort_by("document"))
        links_of = _lists(pa.StructArray.from_arrays(
            [links["a"].combine_chunks(), links["b"].combine_chunks(), pc.cast(links["n_sum"], pa.int32()).combine_chunks()],
            ["a", "b", "n"]), np.bincount(links["document"].to_numpy(), minlength=len(rows)))
        groups = [";".join(map(self._groups.__getitem__, row)) if good else "" for row, good in zip(numbers, exact)]
        return [*map(pa.array, totals), links_of, pa.array(groups, pa.string())]


_ALIGNERS: dict[int, Aligner] = {}


def align_tokens(docs: DataFrame, ranks_path: str, pieces_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row of `docs`: its key; the number of tokens by the ranks (A) and by the pieces (B), of groups
    and of links; `links`, the distinct pairs of linked ids and how often each occurs; and `groups`, the ids
    of all groups in order, as in `1,2|3;4|5,6`.

    Texts that are null or empty, or that a tokenizer's tokens don't spell exactly, have no tokens. Keys may
    repeat or be null; other columns are left out. There is no shuffle."""
    files = docs.sparkSession.sparkContext.broadcast([Path(path).read_bytes() for path in (ranks_path, pieces_path)])
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = hash(tuple(files.value))
        if name not in _ALIGNERS:
            _ALIGNERS.clear()
            _ALIGNERS[name] = Aligner(*files.value)
        for group in text_groups(batches, 1, 1_000_000):
            yield pa.RecordBatch.from_arrays([group.column(0), *_ALIGNERS[name].align(group.column(1).to_pylist())],
                                             ["key", "n_a", "n_b", "n_groups", "n_links", "links", "groups"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(align, f"key {kind}, {_ALIGNED}").withColumnRenamed("key", key)


def count_links(aligned: DataFrame) -> DataFrame:
    """In how many rows each pair (a, b) of `links` is linked, as `docs`, and whether no other pair of the same a
    has more, as `best`. Tasks count their rows' pairs first, and Spark adds up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = pc.list_flatten(batch.column(0))
            if len(links):
                counts = (pa.table({name: pc.struct_field(links, name) for name in ("a", "b")})
                          .group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")]))
                yield from counts.select(["a", "b", "count_all"]).rename_columns(["a", "b", "docs"]).to_batches()

    counts = aligned.select("links").mapInArrow(count, "a int, b int, docs long").groupBy("a", "b").agg(F.sum("docs").alias("docs"))
    return counts.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("a")))


def rate_links(aligned: DataFrame, counts: DataFrame, row: str, common_share: float = COMMON_SHARE) -> DataFrame:
    """For every value of `row`, which must be unique in `aligned`: `n_best`, how many of its links are the best
    of their a, and `count_sum`, the sum of all links' counts. Rows without links are left out.

    Common pairs, whose number has a bound, are joined by broadcast, so that no task gets a third of all
    documents for one pair. The others are joined by a shuffle."""
    total = counts.agg(F.coalesce(F.sum("docs"), F.lit(0))).first()[0]
    links = aligned.select(F.col(row).alias("row"), F.inline("links"))
    is_common = F.col("docs") >= total * common_share
    sums = [F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("docs")).alias("count_sum")]
    common, rare = counts.where(is_common), counts.where(~is_common)
    return (links.join(F.broadcast(common), ["a", "b"]).groupBy("row").agg(*sums)
            .union(links.join(F.broadcast(common), ["a", "b"], "left_anti").join(rare, ["a", "b"]).groupBy("row").agg(*sums))
            .groupBy(F.col("row").alias(row)).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
