"""Aligned tokens against the tokenizers themselves and a comparison of all byte ranges, on made-up texts."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoprank.llm.alignment import align_tokens, count_links, rate_links

SCHEMA = "doc_id long, text string, links string, a string"
RANKS, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))


def texts():
    rnd = random.Random(2)
    words = ["the", "token", "tokenizers", "é½", "日本語", "don't", "3.14", "\n", "\t", " ", "  ", "▁", "\x00", "🙂", "<s>",
             "<|endoftext|>", "<0x0A>", "end.", " ", "　", "\x1c", "a" * 30]
    made_up = ["".join(rnd.choice(words) + rnd.choice(["", " ", " ", " "]) for _ in range(rnd.randint(1, 25))) for _ in range(250)]
    return [None, "", " ", "\n ", "a", "▁", "word " * 800, *made_up, *made_up[:5]]


def ranges(tokens):
    out, at = [], 0
    for number, data in tokens:
        out.append((at, at + len(data), number))
        at += len(data)
    return out


@pytest.fixture(scope="module")
def tokenise():
    byte_level = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    # a byte-level vocabulary writes printable bytes as themselves, the others as characters from 256 on
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}

    def both(text):
        if not text:
            return [], []
        a = [(i, bytes(map(byte_of.get, byte_level.id_to_token(i)))) for i in byte_level.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[1:-1], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
             for i in pieces.encode(text) for p in [pieces.id_to_piece(i)]]
        exact = b"".join(data for _, data in a) == b"".join(data for _, data in b) == (" " + text).encode()
        return (ranges(a), ranges(b)) if exact else ([], [])

    return both


def test_alignment_and_counts(spark, tokenise):
    rows = [(i % 200 or None, text, "clash", "clash") for i, text in enumerate(texts())]
    aligned = align_tokens(spark.createDataFrame(rows, SCHEMA).coalesce(1), RANKS, PIECES)
    aligned = aligned.withColumn("row", F.monotonically_increasing_id()).cache()
    found, links_of = aligned.orderBy("row").collect(), []
    for (key, text, *_), row in zip(rows, found, strict=True):
        a, b = tokenise(text)
        links = [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]
        ends = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        groups = ["|".join(",".join(str(i) for _, e, i in side if begin < e <= end) for side in (a, b))
                  for begin, end in zip([0, *ends], ends)]
        assert (row.doc_id, row.n_a, row.n_b, row.n_groups) == (key, len(a), len(b), len(ends))
        assert row.groups == ";".join(groups) and row.n_links == len(links)
        assert {(link.a, link.b): link.n for link in row.links} == Counter(links)
        links_of.append({(link.a, link.b): link.n for link in row.links})
    docs = Counter(link for links in links_of for link in links)
    most = Counter()
    for (a, _), n in docs.items():
        most[a] = max(most[a], n)
    wanted = {row.row: (sum(n for link, n in links.items() if docs[link] == most[link[0]]),
                        sum(n * docs[link] for link, n in links.items())) for row, links in zip(found, links_of) if links}
    counts = count_links(aligned)
    assert {(row.a, row.b): (row.docs, row.best) for row in counts.collect()} == {k: (n, n == most[k[0]]) for k, n in docs.items()}
    for share in (5e-6, 0.01):  # nearly all pairs are common, or few
        assert {row.row: (row.n_best, row.count_sum) for row in rate_links(aligned, counts, "row", share).collect()} == wanted


def test_empty_table(spark):
    aligned = align_tokens(spark.createDataFrame([], SCHEMA), RANKS, PIECES)
    assert aligned.collect() == [] and rate_links(aligned, count_links(aligned), "doc_id").collect() == []
