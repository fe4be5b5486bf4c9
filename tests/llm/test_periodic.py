"""Periodic runs against a search by the definition, on made-up texts."""

import random

import numpy as np
import pytest

from shoprank.llm.periodic import find_runs, periodic_runs

SCHEMA = "doc_id long, text string, key string, runs string"


def runs_by_definition(words, min_words):
    """Every maximal match of the text with itself, by lag; the smallest lag of a stretch is its period."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        i = 0
        while i + lag < len(words):
            j = i
            while j + lag < len(words) and words[j] == words[j + lag]:
                j += 1
            if j > i and j - i + lag >= max(min_words, 2 * lag):
                found.setdefault((i, j - i + lag), lag)
            i = max(i, j) + 1
    return sorted(((start, length, lag) for (start, length), lag in found.items()), key=lambda r: (r[0], r[2]))


def words_of(rnd):
    n, kinds = rnd.randint(0, 60), rnd.choice([1, 2, 2, 3, 5])
    words = [rnd.randrange(kinds) for _ in range(n)]
    if n and rnd.random() < 0.5:
        a = rnd.randrange(n)
        p = rnd.randint(1, n - a)
        words[a:] = [words[a + i % p] for i in range(n - a)]
    return words


@pytest.mark.parametrize("min_words", [2, 5, 12])
def test_finds_every_run_of_many_documents(min_words):
    rnd = random.Random(min_words)
    for _ in range(300):
        docs = [words_of(rnd) for _ in range(rnd.randint(0, 4))]
        starts = np.cumsum([0, *map(len, docs)])
        wanted = [(start + begin, length, period) for doc, begin in zip(docs, starts.tolist())
                  for start, length, period in runs_by_definition(doc, min_words)]
        assert list(map(tuple, find_runs(np.array(sum(docs, []), np.int64), starts, min_words).tolist())) == wanted


def test_work_stays_in_proportion_for_repetitive_texts():
    one_word = np.zeros(400_000, np.int64)
    assert find_runs(one_word, np.array([0, len(one_word)])).tolist() == [[0, 400_000, 1]]
    one_word[200_000] = 1
    assert find_runs(one_word, np.array([0, len(one_word)])).tolist() == [[0, 200_000, 1], [200_001, 199_999, 1]]


def test_texts_are_cut_to_the_first_period(spark):
    rnd = random.Random(3)
    texts = [None, "", " \n\t", "a", "once", "a b " * 20, "x\t a b c\n" * 9 + " end", "ü é " * 3000]
    texts += [" ".join(map(str, words_of(rnd))) for _ in range(60)]
    rows = [(i % 50 or None, text, "clash", "clash") for i, text in enumerate(texts)]
    found = periodic_runs(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()
    assert [row.doc_id for row in found] == [row[0] for row in rows]
    for text, row in zip(texts, found):
        words = (text or "").split()
        wanted = runs_by_definition(words, 12) if len(words) < 1000 else [(0, 6000, 2)]
        assert row.n_words == len(words) and list(map(tuple, row.runs)) == wanted
        gone = {i for start, length, period in wanted for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(word for i, word in enumerate(words) if i not in gone)


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).collect() == []
