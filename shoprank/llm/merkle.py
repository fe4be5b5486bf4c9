"""Merkle-tree fingerprints of documents.

The root covers sections (paragraphs up to a blank line), these cover paragraphs
(lines), and these cover short pieces whose ends depend on the text near them,
so that an edit changes only the pieces it touches. A piece ends where a hash of its
last characters is low, which works alike in every script. Every node is the SHA-256 of its
children, so equal roots mean equal texts. The fingerprint keeps the root and
a short hash of every piece, in the tree's order: `root|section/section`, a
section being `paragraph,paragraph` and a paragraph its pieces' hashes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

# Characters of a piece, and those at its end that are hashed. As the hashed ones are
# fewer than the shortest piece, they never reach into the piece before.
_SHORTEST, _LONGEST, _HASHED = 20, 64, 6
_LOW = (1 << 32) // 20  # one hash in 20 is below
_HEX = 6  # digits kept of a piece's hash


def _end_hashes(text: str) -> np.ndarray:
    """For every place in `text` from `_HASHED` on, a hash of the characters just before it."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    count = max(0, len(codes) - _HASHED + 1)
    mixed = np.zeros(count, np.uint32)
    for i in range(_HASHED):
        mixed *= np.uint32(0x01000193)
        mixed ^= codes[i:i + count]
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        mixed ^= mixed >> np.uint32(shift)
        mixed *= np.uint32(factor)
    return mixed ^ (mixed >> np.uint32(16))


def _cut(text: str, start: int, end: int, hashes: np.ndarray, low: list[int]) -> list[str]:
    """The pieces of `text[start:end]`; `low` has the places with a low hash.

    Where none is low for `_LONGEST` characters, the lowest one ends the piece, the last of equal
    ones. So pieces of repetitive text also start at the same places after an edit."""
    pieces = []
    while start < end:
        i = bisect_left(low, start + _SHORTEST)
        cut = low[i] if i < len(low) else end
        if cut > start + _LONGEST and end > start + _LONGEST:
            near = hashes[start + _SHORTEST - _HASHED:start + _LONGEST - _HASHED + 1]
            cut = start + _LONGEST - int(near[::-1].argmin())
        cut = min(cut, end)
        pieces.append(text[start:cut])
        start = cut
    return pieces


def fingerprint(text: str) -> str:
    """The fingerprint of one text; an empty one is a single empty paragraph."""
    sections, shown = [], []
    paragraphs, own = [], []
    lines = text.split("\n")
    hashes, start = _end_hashes(text), 0
    low = (np.flatnonzero(hashes < _LOW) + _HASHED).tolist()
    for i, line in enumerate(lines):
        pieces = [sha256(piece.encode()).digest() for piece in _cut(text, start, start + len(line), hashes, low)]
        start += len(line) + 1
        paragraphs.append(sha256(b"paragraph" + b"".join(pieces)).digest())
        own.append("".join([piece.hex()[:_HEX] for piece in pieces]))
        if not line.strip() or i == len(lines) - 1:
            sections.append(sha256(b"section" + b"".join(paragraphs)).digest())
            shown.append(",".join(own))
            paragraphs, own = [], []
    return f"{sha256(b'document' + b''.join(sections)).hexdigest()[:32]}|{'/'.join(shown)}"


def _pieces(tree: str) -> list[str]:
    return [p[i:i + _HEX] for p in tree.replace("/", ",").split(",") for i in range(0, len(p), _HEX)]


def likeness(one: str, other: str) -> float:
    """Share of pieces that two fingerprints have in common, 0 to 1; 1 only for equal texts."""
    if one == other:
        return 1.0
    a, b = _pieces(one.partition("|")[2]), _pieces(other.partition("|")[2])
    if not a or not b:
        return 0.0
    common = Counter(a) & Counter(b)
    return min(2 * sum(common.values()) / (len(a) + len(b)), 1 - 1e-9)


def edited_paragraphs(one: str, other: str) -> list[tuple[int, int]]:
    """(section, paragraph) of `one` that differ from `other` in the same place. Equal
    branches are skipped whole."""
    found = []
    ours, theirs = (f.partition("|")[2].split("/") for f in (one, other))
    for i, section in enumerate(ours):
        match = theirs[i] if i < len(theirs) else None
        if one != other and section != match:
            rest = match.split(",") if match is not None else []
            found += [(i, j) for j, p in enumerate(section.split(",")) if j >= len(rest) or p != rest[j]]
    return found


@F.arrow_udf(StringType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint(text or "") for text in texts.to_pylist()], pa.string())


@F.arrow_udf(DoubleType())
def _likeness(ones: pa.Array, others: pa.Array) -> pa.Array:
    return pa.array([None if a is None or b is None else likeness(a, b)
                     for a, b in zip(ones.to_pylist(), others.to_pylist())], pa.float64())


def merkle_fingerprint(text: str | Column) -> Column:
    """Fingerprint of a text column; null counts as empty."""
    return _fingerprints(F.col(text) if isinstance(text, str) else text)


def fingerprint_likeness(one: str | Column, other: str | Column) -> Column:
    """Likeness of two fingerprint columns; null if either is."""
    return _likeness(F.col(one) if isinstance(one, str) else one, F.col(other) if isinstance(other, str) else other)
