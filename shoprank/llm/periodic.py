"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of words with smallest period q (words q apart are equal), at
least `min_words` and two periods long, that cannot be made longer. All runs of all
documents in a group are found by seed and extend:

* Lags are taken in classes, each twice as long as the one before. A run with a lag
  of k to 2k words matches itself over k words or more, so its class is searched with
  the index of k-word grams, and no run is missed.
* Pairs of equal grams in one document, k to 2k words apart, are seeds. Where a gram
  overlaps its own last occurrence by half, it stands inside a shorter period, and the
  word before it is the same as at every other such place. A seed of two such places is
  never the first of its match, so only pairs with another place are made. This keeps
  the seeds in proportion to the text, even if it is one word a million times.
* Seeds are taken from left to right. A table holds how far each lag of each document is
  covered; seeds before that point are skipped, the others are extended and move it on.

The same stretch can match at a multiple of its period; the smallest lag wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprank.llm.text import text_groups

MIN_WORDS = 12


class RepeatedGrams:
    """Names for the k-word grams of a word array, for k, 2k, 4k and so on: equal grams of one
    document have equal names. Grams that occur once are named -1."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, k: int):
        documents = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        self.words, self.ends = words, starts[1:][documents] if len(words) else words
        names, length = _names(documents << 32 | words), 1
        while length < k:  # lengths add up to k
            step = min(length, k - length)
            names, length = self._joined(names, step), length + step
        self.lengths, self.names = [k], [names]
        while (self.names[-1] >= 0).any():
            self.names.append(self._joined(self.names[-1], self.lengths[-1]))
            self.lengths.append(2 * self.lengths[-1])

    def _joined(self, names: np.ndarray, step: int) -> np.ndarray:
        """Names of the grams that are `step` words longer: each is covered by two shorter ones."""
        at = np.flatnonzero(names[:max(0, len(names) - step)] >= 0)
        at = at[names[at + step] >= 0]
        out = np.full(len(names), -1, np.int64)
        out[at] = _names(names[at] << 32 | names[at + step])
        return out

    def match(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many words from `left` and from `right` on are equal, within the document."""
        size = np.zeros(len(left), np.int64)
        last = len(self.words) - 1
        for length, names in zip(reversed(self.lengths), reversed(self.names)):
            there = names[np.minimum(left + size, last)]
            same = (there >= 0) & (there == names[np.minimum(right + size, last)]) & (right + size <= last)
            size += np.where(same, length, 0)
        going = np.arange(len(left))
        while len(going):  # less than the shortest gram is left
            i, j = left[going] + size[going], right[going] + size[going]
            inside = j < self.ends[right[going]]
            going, i, j = going[inside], i[inside], j[inside]
            going = going[self.words[i] == self.words[j]]
            size[going] += 1
        return size


def _names(keys: np.ndarray) -> np.ndarray:
    """Equal keys get equal numbers, and keys that occur once -1."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    numbers = np.cumsum(new) - 1
    once = new & np.append(new[1:], True) if len(keys) else new
    out = np.empty(len(keys), np.int64)
    out[order] = np.where(once, -1, numbers)
    return out


def _seeds(names: np.ndarray, low: int, high: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (left, right) of equal k-word grams with low <= right - left < high."""
    at = np.flatnonzero(names >= 0)
    at = at[np.argsort(names[at], kind="stable")]
    key = names[at] << 32 | at
    inner = np.zeros(len(at), bool)
    inner[1:] = key[1:] - key[:-1] <= k // 2
    outer = np.flatnonzero(~inner)

    def partners(of: np.ndarray, first: int, after: int) -> tuple[np.ndarray, np.ndarray]:
        begin, end = np.searchsorted(key, key[of] + first), np.searchsorted(key, key[of] + after)
        sizes = end - begin
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return np.repeat(of, sizes), np.repeat(begin, sizes) + place

    left, right = partners(outer, low, high)
    later, earlier = partners(outer, 1 - high, 1 - low)
    again = inner[earlier]  # the others were found from their left place
    left, right = np.append(left, earlier[again]), np.append(right, later[again])
    return at[left], at[right]


def find_runs(words: np.ndarray, starts: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """All runs of all documents as rows (start, length, period), by start and period.

    `words` holds the documents' word numbers one after another, document d from starts[d] to
    starts[d + 1]; the starts of runs count from the beginning of `words`."""
    k = max(1, min_words // 2)
    grams = RepeatedGrams(words, starts, k)
    found = [np.empty((0, 3), np.int64)]
    low = 1
    for k, names in zip(grams.lengths, grams.names):
        left, right = _seeds(names, low, 2 * k, k)
        lag = right - left
        first_word = starts[np.searchsorted(starts, left, "right") - 1]
        # matches of one lag that start within k words of each other are the same match
        strip, lane = (left - first_word) // k, first_word * 2 * k + lag
        order = np.lexsort((left, lane, strip))
        left, lag, strip = left[order], lag[order], strip[order]
        lanes, lane = np.unique(lane[order], return_inverse=True)
        covered = np.zeros(len(lanes), np.int64)
        bounds = np.flatnonzero(np.diff(strip, prepend=-1, append=-1)) if len(strip) else strip
        for begin, end in zip(bounds[:-1], bounds[1:]):
            fresh = np.flatnonzero(left[begin:end] >= covered[lane[begin:end]]) + begin
            fresh = fresh[np.diff(lane[fresh], prepend=-1) != 0]  # the first of each lag
            if len(fresh):
                size = grams.match(left[fresh], left[fresh] + lag[fresh])
                covered[lane[fresh]] = left[fresh] + size
                found.append(np.column_stack([left[fresh], size + lag[fresh], lag[fresh]]))
        low = 2 * k
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(min_words, 2 * runs[:, 2])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    smallest = np.ones(len(runs), bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeated(runs: np.ndarray, n_words: int) -> np.ndarray:
    """Marks the words that a run contains after its first period."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def _search(texts: list[str | None], min_words: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Word counts, runs and collapsed texts of a group of documents."""
    rows = [(text or "").encode().split() for text in texts]  # splits at ASCII white space, as words do
    words = pa.array([word for row in rows for word in row], pa.large_binary())
    starts = np.cumsum([0, *map(len, rows)], dtype=np.int64)
    numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    runs = find_runs(numbers, starts, min_words)
    kept = ~_repeated(runs, len(numbers))
    left = np.append(0, np.cumsum(kept))[starts]
    collapsed = [b" ".join(row) if len(row) == end - begin else b" ".join(np.array(row, object)[kept[a:b]])
                 for row, begin, end, a, b in zip(rows, left[:-1], left[1:], starts[:-1], starts[1:])]
    document = np.searchsorted(starts, runs[:, 0], "right") - 1
    ends = np.searchsorted(document, np.arange(len(rows) + 1))
    found = pa.StructArray.from_arrays([pa.array(column) for column in (runs[:, 0] - starts[document], *runs[:, 1:].T)],
                                       ["start", "length", "period"])
    return (pa.array(np.diff(starts)), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), found),
            pa.array(collapsed, pa.binary()).cast(pa.string()))


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """For every row of `docs`: its key, `n_words`, `runs` (start word, length and period of
    each, by start and period) and `collapsed`, the text with each run cut to its first period and
    words joined by single spaces.

    Words are separated by ASCII white space. Null, empty and blank texts have no words and no runs.
    Keys may repeat or be null; other columns are left out. There is no shuffle."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in text_groups(batches, 1):
            yield pa.RecordBatch.from_arrays([group.column(0), *_search(group.column(1).to_pylist(), min_words)],
                                             ["key", "n_words", "runs", "collapsed"])

    kind = rows.schema["key"].dataType.simpleString()
    return (rows.mapInArrow(search, f"key {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, "
                                    "collapsed string")
            .withColumnRenamed("key", key))
