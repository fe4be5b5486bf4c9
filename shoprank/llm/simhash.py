"""Near-duplicate documents by SimHash, found through fuzzy hashing with the Golay code.

A document's fingerprint has 64 bits: each is the majority of that bit in the
XXH64 hashes of the document's word shingles. Two documents are linked if
their fingerprints differ in at most `MAX_DISTANCE` bits; groups are the
connected components of these links.

To find links without comparing all pairs, the fingerprint is cut into three
segments of at most 23 bits. The binary Golay code assigns each 23-bit word to
codewords near it: to the nearest one if that is at most two bits away, and
otherwise to all (six) at a distance of three or four. Two words that differ in
at most two bits always share a codeword. Of at most four errors over
three segments, some two segments have at most two together, so linked
fingerprints share a pair of codewords there. Fingerprints with a common pair
are joined and their real distance is checked, so no link is missed or made up.

Only distinct fingerprints are joined, whatever the number of copies.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoprank.llm.components import connected_components
from shoprank.sources.tables import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4  # what three segments and two-error keys cover
SEED = 42
_SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
_PAIRS = ((0, 1), (0, 2), (1, 2))
_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text in UTF-8, with A-Z read as a-z. A text with fewer words than
    a shingle is one shingle; one without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
                if len(words) >= shingle_words else [b" ".join(words)])
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), ">u8", count).view(np.uint8)
    ones = sum(np.unpackbits(hashes[at:at + 8 * _CHUNK]).reshape(-1, 64).sum(0, dtype=np.int64)
               for at in range(0, len(hashes), 8 * _CHUNK))
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


@lru_cache(1)
def golay_keys() -> tuple[np.ndarray, np.ndarray]:
    """For each 11-bit syndrome, the codeword shifts that lead from a word to its keys.

    The perfect code puts every 23-bit word within three bits of one codeword,
    and words with the same syndrome (remainder modulo the generator polynomial)
    differ from their codewords by the same error patterns. Returns the patterns
    [2048, 6] and how many of them count: one, or six.
    """
    generator = 0b101011100011
    words = np.arange(1 << 23, dtype=np.uint32)
    syndromes = _syndrome(words, generator)
    weights = np.bitwise_count(words)
    patterns, counts = np.zeros((2048, 6), np.uint32), np.ones(2048, np.int64)
    near = np.flatnonzero(weights <= 3)
    patterns[syndromes[near], 0] = near
    far = np.flatnonzero(weights == 4)
    order = np.argsort(syndromes[far], kind="stable")
    far = far[order]
    hard = np.bitwise_count(patterns[:, 0]) == 3
    for s, group in zip(*_groups(syndromes[far], far)):
        if hard[s]:
            patterns[s, 1:1 + len(group)] = group
            counts[s] = 1 + len(group)
    return patterns, counts


def _groups(keys, values):
    found, first = np.unique(keys, return_index=True)
    return found, np.split(values, first[1:])


def _syndrome(words: np.ndarray, generator: int = 0b101011100011) -> np.ndarray:
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> np.uint32(bit)) & np.uint32(1)) * np.uint32(generator << (bit - 11))
    return rest


def join_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All join keys of the fingerprints: the index of the fingerprint, the key (which
    two segments, and a codeword for each), and whether the codeword is its segment's
    first (1: of the first segment, 2: of the second, 3: of both)."""
    patterns, counts = golay_keys()
    codewords, sizes = [], []
    for first, width in _SEGMENTS:
        word = ((prints >> np.uint64(first)) & np.uint64((1 << width) - 1)).astype(np.uint32)
        syndrome = _syndrome(word)
        # a codeword is known by its 12 high bits
        codewords.append(((word[:, None] ^ patterns[syndrome]) >> np.uint32(11)).astype(np.int64))
        sizes.append(counts[syndrome])
    owners, keys, firsts = [], [], []
    is_first = ((np.arange(6)[:, None] == 0) + 2 * (np.arange(6) == 0)).astype(np.int8)
    for pair, (i, j) in enumerate(_PAIRS):
        real = (np.arange(6)[None, :, None] < sizes[i][:, None, None]) & (np.arange(6) < sizes[j][:, None, None])
        both = (codewords[i][:, :, None] << 12 | codewords[j][:, None, :]) | pair << 24
        owners.append(np.nonzero(real)[0])
        keys.append(both[real])
        firsts.append(np.broadcast_to(is_first, real.shape)[real])
    return np.concatenate(owners), np.concatenate(keys), np.concatenate(firsts)


def _once() -> str:
    """SQL that leaves few of the many keys by which two fingerprints p and q meet: the first two
    segments with at most two errors, and where a segment is equal in both, its first codeword."""
    masks = [((1 << width) - 1) << first for first, width in _SEGMENTS]
    part = [f"(p ^ q) & {mask if mask < 1 << 63 else mask - (1 << 64)}" for mask in masks]
    errors = [f"bit_count({x})" for x in part]
    near = [f"{errors[i]} + {errors[j]} <= 2" for i, j in _PAIRS]
    cases = [" AND ".join([*(f"NOT {near[earlier]}" for earlier in range(pair)), near[pair],
                           f"(first & 1 = 1 OR ({part[i]}) <> 0)", f"(first & 2 = 2 OR ({part[j]}) <> 0)"])
             for pair, (i, j) in enumerate(_PAIRS)]
    return "CASE keys.k >> 24 " + " ".join(f"WHEN {pair} THEN {case}" for pair, case in enumerate(cases)) + " END"


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """`docs` with `_print`, the fingerprint as a signed 64-bit number; null texts are empty."""
    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t or b"", shingle_words) for t in texts.cast(pa.large_binary()).to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return docs.withColumn("_print", compute(F.col(text)))


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(a, b), a < b: every two of the distinct fingerprints `prints` (_print) that
    differ in at most `max_distance` bits."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys find distances up to {MAX_DISTANCE}")

    def keyed(batches):
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(values), 4096):
                part = values[at:at + 4096]
                owner, key, first = join_keys(part.view(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.astype(np.int32)), pa.array(part[owner]), pa.array(first)], ["k", "p", "first"])

    keys = prints.select("_print").mapInArrow(keyed, "k int, p long, first byte")
    # Spark takes the keys to be as small as the fingerprints they come from, and would broadcast them
    other = keys.select("k", F.col("p").alias("q")).hint("merge")
    near = F.expr(f"p < q AND bit_count(p ^ q) <= {int(max_distance)} AND {_once()}")
    return (keys.alias("keys").join(other.alias("other"), F.expr("keys.k = other.k") & near)
            .select(F.col("p").alias("a"), F.col("q").alias("b")).distinct())


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: `key`, fingerprint (16 hexadecimal digits) and component_id,
    the smallest key of the group of documents that links connect it with.

    Null and empty texts have fingerprint 0 and are linked like others. An
    empty table gives an empty result. `key` must be unique.
    """
    marked = materialize(with_fingerprints(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")),
                                           "_text", shingle_words).select("_key", "_print"), "fingerprints")
    lowest = materialize(marked.groupBy("_print").agg(F.min("_key").alias("_first")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(lowest, max_distance))
    joined = lowest.join(groups.hint("merge"), lowest["_print"] == groups["node"], "left")
    members = joined.select("_print", F.coalesce("component", "_print").alias("_group"), "_first")
    smallest = members.groupBy("_group").agg(F.min("_first").alias("component_id"))
    component = members.join(smallest.hint("merge"), "_group").select("_print", "component_id")
    return marked.join(component.hint("merge"), "_print").select(
        F.col("_key").alias(key), F.lower(F.lpad(F.hex("_print"), 16, "0")).alias("fingerprint"), "component_id")
