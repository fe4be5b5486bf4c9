"""Removal of shared lines against plain counting, on made-up texts."""

import random
from collections import Counter

import numpy as np
import pytest

from shoprank.llm.lines import LineCounts, drop_common_lines, index_lines

SCHEMA = "doc_id long, text string, key string, part string, kept string"


@pytest.mark.parametrize("n", [0, 1, 2, 70, 50_000])
def test_each_line_has_its_own_place(n):
    rng = np.random.default_rng(n)
    digests = np.unique(rng.integers(0, 2 ** 63, (n, 2)).astype(np.uint64), axis=0)
    index = LineCounts.build(digests, np.arange(len(digests)) + 1)
    index = LineCounts.of_row(*index.row())
    assert index.lookup(digests).tolist() == list(range(1, len(digests) + 1))
    strangers = rng.integers(0, 2 ** 63, (10_000, 2)).astype(np.uint64)
    assert not index.lookup(strangers).any()


def made_up_texts():
    rnd = random.Random(1)
    shared = [" Home | About ", "HOME | ABOUT", "É accent", "é accent", "\tMenu\r", "menu", "ſ", "same", "x", ""]
    lines = lambda: [rnd.choice(shared) if rnd.random() < 0.5 else f"line {rnd.randrange(60)}" for _ in range(rnd.randint(1, 9))]
    return ["\n".join(lines()) for _ in range(150)] + [None, "", "\n", "same", "x" * 30_000 + "\nsame\nsame"] + ["one text\nfor many"] * 90


@pytest.mark.parametrize("common_share", [1e-5, 0.02, 1.1])
@pytest.mark.parametrize("min_chars", [1, 6])
def test_drops_what_many_documents_share(spark, common_share, min_chars):
    texts = made_up_texts()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    keys = [[line.strip(" \t\n\v\f\r").translate(lower) for line in (text or "").split("\n")] for text in texts]
    docs = Counter(key for row in keys for key in set(row))
    wanted = Counter()
    for i, (text, row) in enumerate(zip(texts, keys)):
        lines = (text or "").split("\n")
        kept = [line for line, key in zip(lines, row) if len(key) < min_chars or docs[key] < 10]
        wanted[i % 200 or None, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    rows = spark.createDataFrame([(i % 200 or None, text, "clash", "clash", "clash") for i, text in enumerate(texts)], SCHEMA)
    index = index_lines(rows, shard_lines=20, common_share=common_share)
    assert index.n_shards > 1
    assert Counter(map(tuple, drop_common_lines(rows, index, min_chars=min_chars).collect())) == wanted


def test_empty_table_and_lines_of_another_corpus(spark):
    none, some = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "a\nb", "", "", "")], SCHEMA)
    index = index_lines(none)
    assert drop_common_lines(none, index).collect() == []
    assert [row.kept for row in drop_common_lines(some, index, min_docs=1).collect()] == ["a\nb"]
    assert [row.kept for row in drop_common_lines(some, index_lines(some), min_docs=1).collect()] == [""]
