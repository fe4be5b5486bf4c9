"""An interpolated modified Kneser-Ney language model of word pairs.

Counting: each task reduces its words, and then its pairs of neighbouring words, to
sorted arrays of distinct keys with counts, and sends them to shards by ranges of
the key. A shard merges the arrays it gets. A frequent word or pair is one entry from
each task, and the pairs of a frequent word are dealt over many shards.

Storage: the merged arrays are written as they are, one file a shard, to the shared
checkpoint folder. Workers map the files into memory and find keys by binary
search, so a model may be larger than a worker's memory.

A text is its words and an end token. The end token is also what precedes the
first word. Words are known by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoprank.session import fresh_dir
from shoprank.sources.tables import materialize

_END = xxh64_intdigest(b"\n")  # no word contains it
_BLOCK_BYTES = 5_000_000
_U8, _F8, _F4 = np.dtype("<u8"), np.dtype("<f8"), np.dtype("<f4")


def _blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Token hashes of the texts in blocks of bounded size, and each text's number of tokens."""
    hashes, counts, size = [], [], 0
    for text in texts:
        data = (text.as_py() or "").encode()
        words = data.lower().split()
        found = np.fromiter(map(xxh64_intdigest, words), _U8, len(words))
        hashes += [found, np.array([_END], _U8)]
        counts.append(len(words) + 1)
        size += len(data)
        if size > _BLOCK_BYTES:
            yield np.concatenate(hashes), np.array(counts)
            hashes, counts, size = [], [], 0
    if counts:
        yield np.concatenate(hashes), np.array(counts)


def _merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def _dealt(shards: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """(shard, bytes of each column's part) for every shard that occurs."""
    order = np.argsort(shards, kind="stable")
    shards = shards[order]
    edges = np.flatnonzero(np.r_[True, shards[1:] != shards[:-1], True]) if len(shards) else []
    columns = [c[order] for c in columns]
    for a, b in zip(edges[:-1], edges[1:]):
        yield int(shards[a]), *(c[a:b].tobytes() for c in columns)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if isinstance(c[0], bytes) else pa.int32())
                                       for c in zip(*rows)], names)


def _write_arrays(table: DataFrame, folder: str) -> list[str | None]:
    """Write each row's `value` (binary) as the file of its `shard`; returns the files by shard."""
    (table.select("shard", F.col("value").cast("string")).write.partitionBy("shard").text(folder))
    files = {int(path.rpartition("shard=")[2].partition("/")[0]): path
             for path in table.sparkSession.read.format("binaryFile").load(folder).inputFiles()}
    return [files.get(i) for i in range(max(files, default=-1) + 1)]


def _share(spark: SparkSession, files: list[str | None]) -> list[str | None]:
    """Files that workers can map: those on a file system that all machines see as they are, and
    others copied by Spark to each machine that needs them."""
    out = []
    for path in files:
        if path and not path.startswith("file:"):
            spark.sparkContext.addFile(path)
            path = "copied:" + path.rpartition("/")[2]
        out.append(path and path.removeprefix("file://").removeprefix("file:"))
    return out


def _open(path: str) -> np.ndarray:
    """The file without the line end that closes it."""
    return np.memmap(SparkFiles.get(path[7:]) if path.startswith("copied:") else path, np.uint8, "r")[:-1]


@dataclass
class NgramModel:
    """Where the arrays lie, and the model's few global numbers."""

    shards: int
    words: list[str | None]
    contexts: list[str | None] = field(default_factory=list)
    pairs: list[str | None] = field(default_factory=list)
    first_id: np.ndarray = None  # of each word shard
    before: np.ndarray = None  # training tokens in earlier word shards
    tokens: float = 0.0
    distinct: int = 0
    pair_discounts: tuple = ()
    word_discounts: tuple = ()
    pair_types: float = 0.0
    spread: float = 0.0  # probability that the word level gives to the uniform one
    _open_files: dict = field(default_factory=dict)

    def __getstate__(self):
        return self.__dict__ | {"_open_files": {}}

    def _arrays(self, kind: str, shard: int) -> tuple[np.ndarray, ...] | None:
        """Columns of one file: hashes, counts and running counts of words; followers seen once, twice,
        more often, and preceding words of words; keys and counts of pairs."""
        if (kind, shard) not in self._open_files:
            files = getattr(self, kind)
            path = files[shard] if shard < len(files) else None
            types = {"words": (_U8, _F8, _F8), "contexts": (_F4,) * 4, "pairs": (_U8, _F4)}[kind]
            found = None
            if path:
                data = _open(path)
                n, at, found = len(data) // sum(t.itemsize for t in types), 0, []
                for t in types:
                    found.append(data[at:at + n * t.itemsize].view(t))
                    at += n * t.itemsize
            self._open_files[kind, shard] = found
        return self._open_files[kind, shard]

    def word_shard(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) * np.uint64(self.shards) >> np.uint64(32)).astype(np.int64)

    def pair_shard(self, h: dict, w: dict) -> np.ndarray:
        """Grows with (h, w), and gives all shards about as many training pairs as if words were
        independent. The pairs of a frequent first word lie in several shards."""
        at = (h["before"] + h["count"] * w["before"] / self.tokens) / self.tokens
        return np.minimum((at * self.shards).astype(np.int64), self.shards - 1)

    def look_up(self, hashes: np.ndarray) -> dict[str, np.ndarray]:
        """For sorted word hashes: id (-1: unknown), count, and training tokens of smaller hashes;
        with contexts also the follower and predecessor counts."""
        out = {"id": np.full(len(hashes), -1, np.int64), "count": np.zeros(len(hashes)), "before": np.zeros(len(hashes))}
        more = ("once", "twice", "often", "preceding") if self.contexts else ()
        out |= {name: np.zeros(len(hashes)) for name in more}
        shards = self.word_shard(hashes)
        for shard in np.unique(shards).tolist():
            if (arrays := self._arrays("words", shard)) is None:
                continue
            a, b = np.searchsorted(shards, [shard, shard + 1])
            keys, counts, running = arrays
            at = np.minimum(np.searchsorted(keys, hashes[a:b]), len(keys) - 1)
            hit = np.flatnonzero(keys[at] == hashes[a:b])
            at, hit = at[hit], hit + a
            out["id"][hit] = self.first_id[shard] + at
            out["count"][hit] = counts[at]
            out["before"][hit] = self.before[shard] + running[at] - counts[at]
            for name, column in zip(more, self._arrays("contexts", shard) if more else ()):
                out[name][hit] = column[at]
        return out

    def pair_counts(self, keys: np.ndarray, shards: np.ndarray) -> np.ndarray:
        out = np.zeros(len(keys))
        order = np.argsort(shards, kind="stable")
        edges = np.searchsorted(shards[order], np.arange(self.shards + 1))
        for shard in np.flatnonzero(np.diff(edges)).tolist():
            if (arrays := self._arrays("pairs", shard)) is None:
                continue
            own = order[edges[shard]:edges[shard + 1]]
            at = np.minimum(np.searchsorted(arrays[0], keys[own]), len(arrays[0]) - 1)
            out[own] = np.where(arrays[0][at] == keys[own], arrays[1][at], 0)
        return out


def _neighbours(hashes: np.ndarray, model: NgramModel):
    """Facts on the distinct words of a block, and for each token the places of the word before it and its own."""
    distinct, word = np.unique(hashes, return_inverse=True)
    end = int(np.searchsorted(distinct, np.uint64(_END)))
    return model.look_up(distinct), np.r_[end, word[:-1]], word


def _discounts(n: np.ndarray) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts from how many keys occur once, twice, three and four times."""
    if not all(n[:4]):
        return (0.5, 0.75, 0.75)
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(float(np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0.01, k)) for k in (1, 2, 3))


def _discount(counts: np.ndarray, discounts: tuple) -> np.ndarray:
    return np.array([0.0, *discounts])[np.minimum(counts, 3).astype(np.int64)]


def fit_ngram_model(docs: DataFrame, text: str = "text", shards: int | None = None) -> NgramModel:
    """Count all texts of `docs` (null: empty) and store the model."""
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts, folder = docs.select(text), fresh_dir(spark, "ngrams")
    model = NgramModel(shards, [])
    sent = "shard int, keys binary, counts binary"

    def gather(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return _merge(*(np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("keys", _U8), ("counts", _F8))))

    def count_words(batches):
        for batch in batches:
            for hashes, _ in _blocks(batch.column(0)):
                keys, counts = np.unique(hashes, return_counts=True)
                yield _batch(list(_dealt(model.word_shard(keys), keys, counts.astype(_F8))), ["shard", "keys", "counts"])

    def merge_words(table: pa.Table) -> pa.Table:
        keys, counts = gather(table)
        value = keys.tobytes() + counts.tobytes() + np.cumsum(counts).tobytes()
        return pa.table({"shard": table.column("shard")[:1], "value": pa.array([value], pa.binary()),
                         "distinct": pa.array([len(keys)], pa.int64()), "tokens": pa.array([counts.sum()], pa.float64())})

    words = materialize(texts.mapInArrow(count_words, sent).groupBy("shard").applyInArrow(
        merge_words, "shard int, value binary, distinct long, tokens double"), "words")
    model.words = _share(spark, _write_arrays(words, f"{folder}/words"))
    sizes = np.zeros((2, shards))
    for row in words.select("shard", "distinct", "tokens").collect():
        sizes[:, row.shard] = row.distinct, row.tokens
    model.first_id, model.before = np.cumsum(sizes[0]).astype(np.int64) - sizes[0].astype(np.int64), np.cumsum(sizes[1]) - sizes[1]
    model.distinct, model.tokens = int(sizes[0].sum()), float(sizes[1].sum())
    if not model.tokens:
        return model

    def count_pairs(batches):
        for batch in batches:
            for hashes, _ in _blocks(batch.column(0)):
                facts, before, word = _neighbours(hashes, model)
                places, counts = np.unique(before << 32 | word, return_counts=True)
                h, w = ({name: facts[name][at] for name in ("id", "count", "before")} for at in (places >> 32, places & 0xFFFFFFFF))
                keys = (h["id"] << 32 | w["id"]).astype(_U8)
                yield _batch(list(_dealt(model.pair_shard(h, w), keys, counts.astype(_F8))), ["shard", "keys", "counts"])

    def merge_pairs(table: pa.Table) -> pa.Table:
        keys, counts = gather(table)
        return pa.table({"shard": table.column("shard")[:1],
                         "value": pa.array([keys.tobytes() + counts.astype(_F4).tobytes()], pa.binary())})

    model.pairs = _share(spark, _write_arrays(texts.mapInArrow(count_pairs, sent).groupBy("shard").applyInArrow(
        merge_pairs, "shard int, value binary"), f"{folder}/pairs"))

    def sum_contexts(batches):
        """For each pair shard: what its pairs add to their words' facts; in shard -1, how many pairs occur 1 to 4 times."""
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                if (arrays := model._arrays("pairs", shard)) is None:
                    continue
                keys, counts = arrays
                yield _batch([(-1, np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6).astype(_F8).tobytes(), b"")],
                             ["shard", "keys", "counts"])
                for kind, ids in ((None, keys >> np.uint64(32)), (3, keys & np.uint64(0xFFFFFFFF))):
                    kinds = np.minimum(counts, 3).astype(_U8) - np.uint64(1) if kind is None else np.uint64(kind)
                    found, times = np.unique(ids << np.uint64(2) | kinds, return_counts=True)
                    owner = np.searchsorted(model.first_id, (found >> np.uint64(2)).astype(np.int64), "right") - 1
                    yield _batch(list(_dealt(owner, found, times.astype(_F8))), ["shard", "keys", "counts"])

    def merge_contexts(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        keys, counts = gather(table)
        facts = np.zeros((4, int(sizes[0][shard])), _F4)
        facts[(keys & np.uint64(3)).astype(np.int64), (keys >> np.uint64(2)).astype(np.int64) - model.first_id[shard]] = counts
        times = np.bincount(np.minimum(facts[3], 5).astype(np.int64), minlength=6).astype(_F8)
        return pa.table({"shard": table.column("shard")[:1], "value": pa.array([facts.tobytes()], pa.binary()),
                         "times": pa.array([times.tobytes()], pa.binary())})

    parts = materialize(spark.range(0, shards, 1, shards).select(F.col("id").cast("int"))
                        .mapInArrow(sum_contexts, sent), "context-parts")
    contexts = materialize(parts.where("shard >= 0").groupBy("shard").applyInArrow(
        merge_contexts, "shard int, value binary, times binary"), "contexts")
    model.contexts = _share(spark, _write_arrays(contexts, f"{folder}/contexts"))
    total = lambda rows: sum((np.frombuffer(bytes(r[0]), _F8) for r in rows), np.zeros(6))
    pair_times = total(parts.where("shard < 0").select("keys").collect())
    word_times = total(contexts.select("times").collect())
    model.pair_types = float(pair_times.sum())
    model.pair_discounts, model.word_discounts = _discounts(pair_times[1:]), _discounts(word_times[1:])
    d = model.word_discounts
    model.spread = float(d[0] * word_times[1] + d[1] * word_times[2] + d[2] * word_times[3:].sum()) / model.pair_types
    return model


def token_scores(model: NgramModel, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 probability of each token after the one before it, and its count in training."""
    facts, before, word = _neighbours(hashes, model)
    uniform = 1 / (model.distinct + 1)
    if not model.tokens:
        return np.full(len(word), np.log10(uniform)), np.zeros(len(word))
    own = facts["preceding"]
    level = (own - _discount(own, model.word_discounts)) / model.pair_types + model.spread * uniform
    d = model.pair_discounts
    seen = facts["count"] > 0
    rest = np.where(seen, (d[0] * facts["once"] + d[1] * facts["twice"] + d[2] * facts["often"])
                    / np.where(seen, facts["count"], 1), 1.0)
    places, which = np.unique(before << 32 | word, return_inverse=True)
    at_h, at_w = places >> 32, places & 0xFFFFFFFF
    counts = np.zeros(len(places))
    known = np.flatnonzero(seen[at_h] & seen[at_w])
    h, w = ({name: facts[name][at[known]] for name in ("id", "count", "before")} for at in (at_h, at_w))
    counts[known] = model.pair_counts((h["id"] << 32 | w["id"]).astype(_U8), model.pair_shard(h, w))
    p = (counts - _discount(counts, d)) / np.where(seen, facts["count"], 1)[at_h] + rest[at_h] * level[at_w]
    return np.log10(p)[which], facts["count"][word]


def score_documents(docs: DataFrame, model: NgramModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """`key`, n_tokens, n_known (tokens that training has), base_score (log10 probability by smoothed single
    counts), score (that of the model) and perplexity. Null texts are empty and consist of the end token."""
    def score(batches):
        for batch in batches:
            at = 0
            for hashes, counts in _blocks(batch.column(1)):
                scores, seen = token_scores(model, hashes)
                starts = np.cumsum(counts) - counts
                base = np.log10((seen + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))
                sums = [np.add.reduceat(x, starts) for x in (base, scores)]
                known = np.add.reduceat((seen > 0).astype(np.int64), starts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(counts)), pa.array(counts.astype(np.int64)), pa.array(known),
                     pa.array(sums[0]), pa.array(sums[1]), pa.array(10 ** np.minimum(-sums[1] / counts, 300))],
                    ["key", "n_tokens", "n_known", "base_score", "score", "perplexity"])
                at += len(counts)

    asked = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = asked.schema["key"].dataType.simpleString()
    return asked.mapInArrow(score, f"key {kind}, n_tokens long, n_known long, base_score double, score double, "
                                   "perplexity double").withColumnRenamed("key", key)
