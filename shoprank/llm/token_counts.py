"""Token counts that follow edits without tokenising whole documents again.

Each document keeps a segment tree. Its leaves are stretches of about
`SEGMENT` characters that end where no pre-token can cross, each with its number
of characters and tokens; every inner node has the sums of its two children.
An edit walks down by character sums to the leaves it touches. These are
encoded again, together with neighbours as far as the edit has made a border unsafe,
and the sums above them are updated.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprank.llm.tokens import task_encoder, tiktoken_parts

SEGMENT = 256
_SAFE = re.compile(r"\S(?= \S)")

Count = Callable[[list[str]], list[int]]


def _segments(text: str) -> list[str]:
    out, at = [], 0
    while at < len(text):
        border = _SAFE.search(text, at + SEGMENT - 1)
        end = border.end() if border else len(text)
        out.append(text[at:end])
        at = end
    return out or [""]


class TokenTree:
    """`chars` and `tokens` hold the tree's nodes, the root at 1 and the leaves from
    `len(chars) // 2` on. `encoded` counts the characters that edits had encoded again."""

    def __init__(self, text: str, count: Count):
        leaves = _segments(text)
        size = 1 << (len(leaves) - 1).bit_length()
        self._count, self.text, self.encoded = count, text, 0
        self.chars = [0] * size + [len(leaf) for leaf in leaves] + [0] * (size - len(leaves))
        self.tokens = [0] * size + count(leaves) + [0] * (size - len(leaves))
        for sums in (self.chars, self.tokens):
            for node in range(size - 1, 0, -1):
                sums[node] = sums[2 * node] + sums[2 * node + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def _leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf with character `place` (the last non-empty one beyond the end), and where it starts."""
        node, start = 1, 0
        place = max(0, min(place, self.chars[1] - 1))
        while node < len(self.chars) // 2:
            node *= 2
            if place - start >= self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def _set(self, leaf: int, chars: int, tokens: int) -> None:
        more_chars, more_tokens = chars - self.chars[leaf], tokens - self.tokens[leaf]
        while leaf and (more_chars or more_tokens):
            self.chars[leaf] += more_chars
            self.tokens[leaf] += more_tokens
            leaf //= 2

    def edit(self, start: int, removed: int, inserted: str) -> None:
        """Replace `removed` characters from `start` on; both are cut to the text's length."""
        start = max(0, min(start, len(self.text)))
        end = min(start + max(0, removed), len(self.text))
        first, left = self._leaf_at(start)
        last, right = self._leaf_at(end)
        right += self.chars[last]
        text = self.text[:start] + inserted + self.text[end:]
        grown = len(text) - len(self.text)
        # a border is safe while a lone space follows it and text stands before it
        while left and not _SAFE.match(text, left - 1):
            first, left = self._leaf_at(left - 1)
        while right < len(self.text) and not (right + grown and _SAFE.match(text, right + grown - 1)):
            last, begin = self._leaf_at(right)
            right = begin + self.chars[last]
        part = text[left:right + grown]
        for leaf in range(first + 1, last + 1):
            self._set(leaf, 0, 0)
        self._set(first, len(part), self._count([part])[0])
        self.encoded += len(part)
        self.text = text


def count_after_edits(docs: DataFrame, ranks_path: str, text: str = "text", edits: str = "edits") -> DataFrame:
    """`docs` with n_tokens_before, n_tokens, edited_text and encoded_chars.

    `edits` is an array of (start, removed, inserted), applied in order; places
    count characters of the text as it is then. Null texts are empty, null
    edits change nothing. Columns that already bear a result's name are replaced.
    """
    content = docs.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())
    result = "struct<n_tokens_before long, n_tokens long, edited_text string, encoded_chars long>"

    @F.arrow_udf(result)
    def follow(texts: pa.Array, changes: pa.Array) -> pa.Array:
        encoder = task_encoder(content.value, tiktoken_parts)
        rows = []
        for whole, own in zip(texts.to_pylist(), changes.to_pylist()):
            tree = TokenTree(whole or "", lambda parts: [len(ids) // 4 for ids in encoder.encode(parts)])
            before = tree.total
            for change in own or ():
                if change is not None:
                    tree.edit(change["start"] or 0, change["removed"] or 0, change["inserted"] or "")
            rows.append((before, tree.total, tree.text, tree.encoded))
        columns = zip(*rows) if rows else [()] * 4
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.int64()))],
            ["n_tokens_before", "n_tokens", "edited_text", "encoded_chars"])

    names = ("n_tokens_before", "n_tokens", "edited_text", "encoded_chars")
    return (docs.withColumn("_counts", follow(F.col(text), F.col(edits)))
            .withColumns({name: F.col(f"_counts.{name}") for name in names}).drop("_counts"))
