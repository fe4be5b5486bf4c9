"""Tokenising whole corpora quickly inside Spark tasks.

A byte-level BPE splits a text into pre-tokens and merges the bytes of each by
rank. `TextEncoder` does this once for each distinct word of a task and reuses
the result: texts are cut at spaces that stand between two other characters,
where no pre-token can cross, and the ids of the parts are put together.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterable

import numpy as np
import regex

# How the rank files' vocabularies split a text into pre-tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode's white space
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_RARE = [chr(c) for c in (9, 11, 12, 13, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
_PART = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_MARK = "\ud800"  # cannot occur in a text
_CACHED = 400_000
_GROUP_CHARS = 300_000

Encoder = Callable[[list[str]], list[bytes]]


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """A .tiktoken file: base64 of each token's bytes, and its rank, which is its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class TextEncoder:
    """Texts to token ids, each text's as little-endian unsigned 32-bit numbers.

    `encode_parts` does the same for distinct short strings; what it returns is
    kept for up to `_CACHED` of them.
    """

    def __init__(self, encode_parts: Encoder):
        self._encode_parts = encode_parts
        self._known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        out, group, size = [], [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size > _GROUP_CHARS:
                out += self._encode_group(group)
                group, size = [], 0
        return out + self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> list[bytes]:
        known = self._known
        if len(known) > _CACHED:
            known.clear()
        rows = [_parts(text) for text in texts]
        if unknown := list(set().union(*rows).difference(known)):
            known.update(zip(unknown, self._encode_parts(
                [part[1:] if part[0] == _MARK else " " + part for part in unknown])))
        return [b"".join(map(known.__getitem__, row)) for row in rows]


def _parts(text: str) -> list[str]:
    """A text cut where no pre-token can cross. Parts are kept without the one space
    before them; `_MARK` begins those that have none."""
    if not text:
        return []
    if (text[0] in " \n" or text[-1] in " \n" or "  " in text or " \n" in text or "\n " in text
            or any(space in text for space in _RARE)):
        return [part[1:] if part[0] == " " and part[1:].strip() else _MARK + part for part in _PART.findall(text)]
    parts = text.split(" ")
    parts[0] = _MARK + parts[0]
    return parts


def tiktoken_parts(ranks: dict[bytes, int]) -> Encoder:
    """Encodes parts with the tiktoken library."""
    import tiktoken

    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    line = ranks[b"\n"]

    def encode(parts: list[str]) -> list[bytes]:
        out: list[bytes] = [b""] * len(parts)
        # words after a space are encoded together, as lines of one text
        plain = [i for i, part in enumerate(parts) if part[0] == " " and "\n" not in part and part[1:2] > " "]
        ids = encoding.encode_to_numpy("\n".join([parts[i] for i in plain]), disallowed_special=())
        ends = np.append(np.flatnonzero(ids == line), len(ids))
        if len(ends) == len(plain):
            data, at = ids.tobytes(), 0
            for i, end in zip(plain, (4 * ends).tolist()):
                out[i] = data[at:end]
                at = end + 4
        for i, part in enumerate(parts):
            if part and not out[i]:
                out[i] = np.array(encoding.encode_ordinary(part), np.uint32).tobytes()
        return out

    return encode


class RankedMerges:
    """Byte-pair merges over many distinct words at once.

    The words' bytes lie in one array of ids. Each pass looks up the rank of every
    pair of neighbours and replaces, in each word, the pairs with the word's
    lowest rank by the token they make. Words without a known pair are done.
    """

    _BITS = 20

    def __init__(self, ranks: dict[bytes, int]):
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self._whole = {token: rank for token, rank in ranks.items()}
        self._keys = np.full(1 << self._BITS, -1, np.int64)
        self._ranks = np.zeros(1 << self._BITS, np.int64)
        rest = np.array(list(pairs), np.int64)
        values = np.array(list(pairs.values()), np.int64)
        slots = self._slot(rest)
        while len(rest):  # each free slot takes one key; the others try the next slot
            _, first = np.unique(slots, return_index=True)
            first = first[self._keys[slots[first]] < 0]
            self._keys[slots[first]], self._ranks[slots[first]] = rest[first], values[first]
            left = np.ones(len(rest), bool)
            left[first] = False
            rest, values, slots = rest[left], values[left], (slots[left] + 1) & ((1 << self._BITS) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self._BITS)).astype(np.int64)

    def _rank(self, keys: np.ndarray) -> np.ndarray:
        """Rank of each pair, or a number above all ranks."""
        none = np.int64(1 << 40)
        slots = self._slot(keys)
        there = self._keys[slots]
        out = np.where(there == keys, self._ranks[slots], none)
        open_ = np.flatnonzero((there != keys) & (there >= 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & ((1 << self._BITS) - 1)
            there = self._keys[slots[open_]]
            hit = there == keys[open_]
            out[open_[hit]] = self._ranks[slots[open_[hit]]]
            open_ = open_[~hit & (there >= 0)]
        return out

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each (non-empty) word, as little-endian unsigned 32-bit numbers."""
        out = [b""] * len(words)
        todo = []
        for i, word in enumerate(words):
            if (whole := self._whole.get(word)) is not None:
                out[i] = whole.to_bytes(4, "little")
            else:
                todo.append(i)
        numbers = np.array(todo, np.int64)
        ids = self.byte_ids[np.frombuffer(b"".join([words[i] for i in todo]), np.uint8)]
        sizes = np.array([len(words[i]) for i in todo], np.int64)
        while len(numbers):
            starts = np.cumsum(sizes) - sizes
            ranks = np.full(len(ids), 1 << 40, np.int64)
            ranks[:-1] = self._rank(ids[:-1] << 32 | ids[1:])
            ranks[starts + sizes - 1] = 1 << 40
            lowest = np.minimum.reduceat(ranks, starts)
            done = lowest == 1 << 40
            if done.any():
                stay = np.repeat(~done, sizes)
                data, at = ids[~stay].astype("<u4").tobytes(), 0
                for number, end in zip(numbers[done].tolist(), (4 * np.cumsum(sizes[done])).tolist()):
                    out[number] = data[at:end]
                    at = end
                ids, ranks = ids[stay], ranks[stay]
                numbers, sizes, lowest = numbers[~done], sizes[~done], lowest[~done]
                if not len(numbers):
                    break
            merged = ranks == np.repeat(lowest, sizes)
            # in a run such as "aaaa" the pairs overlap, and every second one counts
            place = np.arange(len(ids))
            before = np.maximum.accumulate(np.where(merged, -1, place))
            merged &= (place - before) % 2 == 1
            ids = np.where(merged, ranks, ids)
            gone = np.zeros(len(ids), bool)
            gone[1:] = merged[:-1]
            sizes = sizes - np.add.reduceat(gone, np.cumsum(sizes) - sizes)
            ids = ids[~gone]
        return out


def merged_parts(ranks: dict[bytes, int]) -> Encoder:
    """Encodes parts by `RankedMerges`, each distinct pre-token once a call."""
    merges, split = RankedMerges(ranks), regex.compile(SPLIT_PATTERN)

    def pieces_of(part: str) -> list[str]:
        # most parts are a space and letters, or have one more sign at the end
        if part[0] == " ":
            if part[1:].isalpha():
                return [part]
            if part[-1] in ".,|!" and part[1:-1].isalpha():
                return [part[:-1], part[-1]]
        return split.findall(part)

    def encode(parts: list[str]) -> list[bytes]:
        pieces = list(map(pieces_of, parts))
        distinct = list(set().union(*pieces))
        ids = dict(zip(distinct, merges.encode([p.encode() for p in distinct])))
        return [b"".join([ids[piece] for piece in row]) for row in pieces]

    return encode


_ENCODERS: dict[tuple[str, int], TextEncoder] = {}


def task_encoder(content: bytes, kind: Callable[[dict[bytes, int]], Encoder]) -> TextEncoder:
    """The encoder for a rank file's content, shared by the tasks that one Python worker runs."""
    name = kind.__name__, hash(content)
    if name not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[name] = TextEncoder(kind(parse_ranks(content)))
    return _ENCODERS[name]
