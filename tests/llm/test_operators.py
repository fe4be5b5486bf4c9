"""The corpus operators against brute force, round trips and held-out accuracy, on small made-up rows."""

import base64
import contextlib
import io
import ipaddress
import os
import random
from collections import Counter
from hashlib import sha1
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from shoprank.llm import language, merkle, ngrams, packing, pseudonyms, quality, simhash, tokens, warc
from shoprank.llm.bpe import decode_column, encode_column
from shoprank.llm.components import connected_components
from shoprank.llm.token_counts import TokenTree, count_after_edits
from shoprank.sources.tables import materialize

SCHEMA = "doc_id long, text string, lang string, kept string, _extra string"
ODD_TEXTS = [None, "", " ", "\n\n", "a", "aaaaaaaaaaaa", "it's  12 é½　x \x00", "\ta b\r\n\r\n c ", "日本語 🙂🙂", "word " * 5000,
             "x" * 20000, "<|endoftext|>"]


def rows(texts):
    return [(i, text, None, "clash", "clash") for i, text in enumerate(texts)]


def ranks_path(name="byte_bpe_50k.tiktoken"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference(name="byte_bpe_50k.tiktoken"):
    with open(ranks_path(name), "rb") as file:
        ranks = tokens.parse_ranks(file.read())
    return tiktoken.Encoding("test", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(rows(ODD_TEXTS + ["a", "", None]), SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def prose(seed, letters, n=200):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice(letters) for _ in range(rnd.randint(2, 8))) for _ in range(n))


def test_encoding_matches_the_library_and_decodes(odd, none):
    path, library = ranks_path("byte_bpe_multi_50k.tiktoken"), reference("byte_bpe_multi_50k.tiktoken")
    found = decode_column(encode_column(odd, path), path).collect()
    assert len(found) == odd.count()
    for row in found:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert encode_column(none, path).count() == 0


@pytest.mark.parametrize("kind", [tokens.tiktoken_parts, tokens.merged_parts])
def test_parts_never_change_the_tokens(kind):
    library, rnd = reference(), random.Random(5)
    texts = ["".join(rnd.choice("ab'st \n\t.1é½ 日-") for _ in range(rnd.randint(0, 40))) for _ in range(3000)]
    with open(ranks_path(), "rb") as file:
        encoder = tokens.TextEncoder(kind(tokens.parse_ranks(file.read())))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == list(map(library.encode_ordinary, texts))


def test_packing_places_every_token_once(odd, none):
    library = reference()
    pieces = packing.pack_documents(odd, ranks_path(), 1, limits=packing.Limits(64, 4, 64)).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for row in odd.collect():
        own = sorted(by_doc[row.doc_id], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
        assert ids == library.encode_ordinary(row.text or "") + [1]
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        total = sum(p.length for p in own)
        assert [p.offset for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert total <= 64 and len(own) <= 4 and total & (total - 1) == 0
    assert packing.pack_documents(none, ranks_path(), 1).count() == 0


def test_packing_respects_the_limit_of_loss_tokens():
    packer, rnd = packing.Packer(packing.Limits(64, 8, 16)), random.Random(2)
    pieces = [packing.Piece(i, 0, n := rnd.randint(1, 150), rnd.randint(0, n)) for i in range(200)]
    sequences = [*packer.add(pieces), *packer.finish()]
    assert all(sum(p.loss() for p in own) <= 16 and sum(p.length for p in own) <= 64 for own in sequences)
    assert sum(p.length for own in sequences for p in own) == sum(p.length for p in pieces)


def test_golay_keys_meet_within_two_errors():
    errors = [0, *(1 << i for i in range(23)), *(1 << i | 1 << j for i, j in combinations(range(23), 2))]
    patterns, counts = simhash.golay_keys()
    leaders = np.array([patterns[s, 0] for s in range(2048)], np.uint32)
    keys = lambda w: [set(row[:n].tolist()) for row, n in zip(w[:, None] ^ patterns[simhash._syndrome(w)],
                                                             counts[simhash._syndrome(w)])]
    own = keys(leaders)
    for error in errors:
        assert all(a & b for a, b in zip(own, keys(leaders ^ np.uint32(error))))


def test_near_duplicates_match_all_pairs(spark, odd, none):
    rnd, texts = random.Random(3), list(ODD_TEXTS)
    for seed in range(12):
        words = prose(seed, "abcdefgh", 300).split()
        for _ in range(12):
            words[rnd.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = np.array([simhash.fingerprint((t or "").encode()) for t in texts], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4
    group = np.arange(len(texts))
    while (smaller := np.array([group[row].min() for row in near])).tolist() != group.tolist():
        group = smaller
    assert [found[i].component_id for i in range(len(texts))] == group.tolist()
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{int(p):016x}" for p in prints]
    assert 12 < len(set(group.tolist())) < len(texts)
    assert simhash.near_duplicates(none).count() == 0


def test_keys_of_fingerprints_are_never_broadcast(spark):
    prints = materialize(spark.range(100).select(F.xxhash64("id").alias("_print")), "prints")
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        simhash.fingerprint_links(prints).explain()
    assert "SortMergeJoin" in plan.getvalue() and "Broadcast" not in plan.getvalue()


def test_components_need_no_broadcast(spark):
    links = spark.range(99).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    limit = "spark.sql.maxBroadcastTableSize"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "1b")
    try:
        found = connected_components(links).collect()
    finally:
        spark.conf.set(limit, before)
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(100)]


def test_pseudonyms_keep_formats_and_links(spark, none):
    # made-up values
    texts = ["card 4785380592391139, 4785-3805-9239-1139", "not a card 4785380592391138", "Ann.B9@mail.example.com",
             "+1 (578) 555-6437 4785380592391139 25.86.162.211", 'token = "24be64439e3e49cf46b2d7c9"', "born 1980-02-29", "born 1980-02-30",
             None, "", "plain text with 42", "x" * 20000]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    new = {r.doc_id: r.text for r in pseudonyms.pseudonymise(docs, "key").collect()}
    for i in (1, 6, 7, 8, 9, 10):
        assert new[i] == texts[i]
    cards = new[0].removeprefix("card ").split(", ")
    assert cards[0] == cards[1].replace("-", "") != "4785380592391139" and cards[0] in new[3]
    assert spark.range(1).select(F.call_function("luhn_check", F.lit(cards[0]))).first()[0]
    assert new[2].endswith(".com") and new[2] != texts[2] and [c.isalnum() for c in new[2]] == [c.isalnum() for c in texts[2]]
    assert "555-6437" not in new[3] and "25.86.162.211" not in new[3] and new[3].startswith("+1 (")
    assert new[4].startswith('token = "') and "24be64439e" not in new[4]
    assert new[5] != texts[5] and spark.range(1).select(F.lit(new[5][5:]).cast("date")).first()[0]
    assert pseudonyms.pseudonymise(none, "key").count() == 0
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        pseudonyms.pseudonymise(docs, "made-up-key").explain("extended")
    assert "Physical Plan" in plan.getvalue() and "made-up-key" not in plan.getvalue()


def test_pseudonyms_of_phones_accounts_and_long_addresses(spark):
    # made-up values and examples from the standards
    found = ["555-123-4567", "555.123.4567", "1-800-555-1234", "(555) 123-4567", "030 12345678", "0171/1234567", "(020) 7946 0958",
             "01 23 45 67 89", "+33 1 23 45 67 89", "+49 (0)30 12345678", "0049 30 12345678", "DE89 3704 0044 0532 0130 00",
             "GB82WEST12345698765432", "PL61 1090 1014 0000 0712 1981 2874", "2001:db8::8a2e:370:7334", "fe80::1", "fdab::beef",
             "2001:0db8:0:0:0:8a2e:370:7334"]
    other = ["DE88 3704 0044 0532 0130 00", "std::vector", "a::b", "12:30:45", "0.12345678", "1,234,567.8901", "1:2:3:4:5:6:7:8::9"]
    docs = spark.createDataFrame(rows([f"see {value} now." for value in found + other]), SCHEMA)
    new = [r.text for r in pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()]
    assert new[len(found):] == [f"see {value} now." for value in other]
    assert all(text.startswith("see ") and text.endswith(" now.") for text in new)
    new = dict(zip(found, (text[4:-5] for text in new)))
    assert [value for value in found if new[value] == value] == []
    shape = lambda value: "".join("0" if c.isdigit() else "A" if c.isalpha() else c for c in value)
    assert all(shape(new[value]) == shape(value) for value in found[:14])
    for value in found[11:14]:
        plain = new[value].replace(" ", "")
        assert plain[:2] == value[:2] and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    followed = spark.createDataFrame(rows(["+49 (0)30 12345678 5 times"]), SCHEMA)
    assert pseudonyms.pseudonymise(followed, "key").first().text == new["+49 (0)30 12345678"] + " 5 times"
    assert new[found[14]] == new[found[17]] and all(ipaddress.ip_address(new[value]).version == 6 for value in found[14:])


def test_spellings_of_a_phone_number_stay_linked(spark):
    # made-up numbers: the country's code, and how one number is written
    numbers = [("1", ["+15551234567", "+1 555 123 4567", "+1 (555) 123-4567", "1-555-123-4567", "(555) 123-4567", "555.123.4567",
                      "001 555 123 4567"]),
               ("49", ["+493012345678", "+49 30 12345678", "+49 (0)30 12345678", "0049 30 12345678", "00493012345678", "030 12345678",
                       "(030) 1234 5678"]),
               ("353", ["+35312345678", "+353 1 234 5678", "00353 1 234 5678"])]
    for code, spellings in numbers:
        docs = spark.createDataFrame(rows(spellings), SCHEMA)
        new = [r.text for r in pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()]
        size = len(spellings[0]) - 1 - len(code)
        national = {"".join(filter(str.isdigit, text))[-size:] for text in new}
        assert len(national) == 1 and national != {spellings[0][-size:]}
        assert new[0].startswith(f"+{code}") and new[1].startswith(f"+{code} ")


def test_feistel_network_is_a_permutation(spark):
    pairs = spark.range(17 * 41).select(F.array((F.col("id") % 17).cast("int"), F.floor(F.col("id") / 17).cast("int")).alias("v"))
    moved = pairs.select(pseudonyms.permute(F.col("v"), F.array(F.lit(17), F.lit(41)), "key", "test").alias("m"), "v")
    assert moved.select("m").distinct().count() == 17 * 41
    assert moved.where("m = v").count() < 20


def test_quality_statistics_match_brute_force(spark, odd, none):
    rnd = random.Random(4)
    texts = ODD_TEXTS + ["\n".join(" ".join(rnd.choice(["a", "b#", "cc", "d"]) for _ in range(rnd.randint(0, 9)))
                                   for _ in range(12)) for _ in range(60)] + [prose(1, "abcdefg"), prose(2, "ab#$%")]
    found = quality.judge_quality(spark.createDataFrame(rows(texts), SCHEMA)).orderBy("doc_id").collect()
    for text, row in zip(texts, found):
        words = (text or "").encode().split()
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if line.encode().split()]
        assert (row.n_words, row.n_dup_lines, row.n_repeat_words) == (
            len(words), len(lines) - len(set(lines)), len(repeated))
        assert row.word_chars == sum(len(w.decode()) for w in words)
        assert row.n_symbols == sum((text or "").count(c) for c in "#*$%&|<>")
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert found[-2].kept and not found[-1].kept
    assert quality.judge_quality(none).count() == 0


def test_language_of_held_out_texts(spark, odd, none):
    letters = {"one": "abcdefgh", "two": "ghijklmn", "three": "éèàùabcd"}
    docs = [(i, prose(i, letters[lang]), lang) for i, lang in enumerate(list(letters) * 30)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    model = language.fit_language_model(table.where("doc_id < 60"))
    found = language.identify_languages(table.where("doc_id >= 60"), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.9 * len(found)
    strange = {r.doc_id: r for r in language.identify_languages(odd, model).collect()}
    assert len(strange) == odd.count()
    assert [strange[i].lang_pred for i in range(4)] == ["und"] * 4 and all(0 <= r.lang_score <= 1 for r in strange.values())
    untaught = language.fit_language_model(none)
    assert {r.lang_pred for r in language.identify_languages(odd, untaught).collect()} == {"und"}


def test_language_network_gradients():
    """Backpropagation through time against finite differences."""
    rng = np.random.default_rng(0)
    x, h = rng.normal(0, 0.5, (9, 256)).astype(np.float32), rng.normal(0, 0.5, (9, 3)).astype(np.float32)
    codes, weight = rng.integers(0, 256, (6, 4)), rng.normal(size=(6, 3, 4)).astype(np.float32)
    kept = []
    states = language._run(x, h, codes, kept)
    _, d_h = language._back(h, codes, states, kept, weight)
    for i, j in ((0, 0), (4, 1), (8, 2)):
        step = np.zeros_like(h)
        step[i, j] = 1e-2
        loss = [(language._run(x, h + s, codes)[1:] * weight).sum() for s in (step, -step)]
        assert abs((loss[0] - loss[1]) / 2e-2 - d_h[i, j]) < 2e-2


def test_archives_round_trip(spark, tmp_path):
    # deliberately awkward payloads: separators of the format itself, and repeated ones
    pages = [(1, "u", "x" * 30000), (2, None, None), (3, "u", ""), (4, "a b", "x" * 30000), (5, "u", "é\r\n\r\nWARC/1.1\r\n"),
             (6, "u", "0\r\n\r\n" * 900)]
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), folder, segment_bytes=4000)
    found = {r.page_id: r for r in warc.page_index(spark, folder).collect()}
    first = {}
    for key, _, html in pages:
        payload = (html or "").encode()
        origin = first.setdefault(payload, key)
        assert (found[key].payload_bytes, found[key].refers_to) == (len(payload), None if origin == key else origin)
        assert found[key].payload_digest == base64.b32encode(sha1(payload).digest()).decode()
    assert warc.http_payload(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\nff\r\nshort") is None


def test_language_model_is_a_distribution_and_matches_counts(spark, odd, none):
    texts = [prose(i % 7, "abc", 60) for i in range(40)] + ODD_TEXTS
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    model = ngrams.fit_ngram_model(docs, shards=5)
    words = [(t or "").encode().lower().split() + [b"\n"] for t in texts]
    counts = Counter(w for own in words for w in own)
    assert (model.tokens, model.distinct) == (sum(counts.values()), len(counts))
    found = {r.doc_id: r for r in ngrams.score_documents(docs, model).collect()}
    assert [found[i].n_tokens for i in range(len(texts))] == list(map(len, words))
    for before in (b"\n", words[0][0]):
        total = 0.0
        for word in [*counts, b"never-seen"]:
            hashes = np.array([ngrams._END if w == b"\n" else ngrams.xxh64_intdigest(w) for w in (before, word, b"\n")], np.uint64)
            total += 10 ** ngrams.token_scores(model, hashes)[0][1]
        assert abs(total - 1) < 1e-5
    empty = ngrams.fit_ngram_model(none, shards=3)
    assert ngrams.score_documents(odd, empty).where("score < 0 OR n_known = 0").count() == odd.count()


def test_fingerprints_find_edits():
    text = "\n".join(prose(i, "abcdnst", 40) for i in range(6))
    lines = text.split("\n")
    edited = "\n".join(lines[:4] + ["new " + lines[4]] + lines[5:])
    one, other = merkle.fingerprint(text), merkle.fingerprint(edited)
    assert merkle.fingerprint(text) == one != other
    assert merkle.edited_paragraphs(one, other) == [(0, 4)] and merkle.edited_paragraphs(one, one) == []
    assert merkle.likeness(one, one) == 1 > merkle.likeness(one, other) > 0.8
    assert merkle.likeness(one, merkle.fingerprint(prose(99, "xyzdnst", 200))) < 0.05
    assert merkle.fingerprint("") != merkle.fingerprint("\n")


@pytest.mark.parametrize("text", [
    prose(1, "абвгдежзиклмнопрст"), "".join(random.Random(2).choices("的一是不了人我在有他这中大来上国", k=1200)), prose(3, "ABCDNST"),
    prose(4, "αβγδεζηθ"), "| 12 | 7.5 " * 100, "word " * 240, "x" * 1200], ids=["cyrillic", "chinese", "upper", "greek", "table", "words", "letter"])
def test_fingerprints_stay_alike_in_every_script(text):
    edits = [text[:500] + "?!" + text[500:], "?!" + text, text[:2 * len(text) // 3] + prose(9, "uvwxyz", 70)]
    for edited, least in zip(edits, (0.75, 0.75, 0.5)):
        assert least < merkle.likeness(merkle.fingerprint(text), merkle.fingerprint(edited)) < 1


def test_followed_counts_equal_full_counts(odd, none):
    library, rnd = reference(), random.Random(6)
    count = lambda parts: [len(library.encode_ordinary(p)) for p in parts]
    for _ in range(300):
        text = "".join(rnd.choice(["a", "bc ", " ", "\n", "it's", "1. ", "word "]) for _ in range(rnd.randint(0, 600)))
        tree = TokenTree(text, count)
        for _ in range(4):
            start, removed = rnd.randint(0, len(text)), rnd.choice([0, 1, 5, 300, 2000])
            inserted = rnd.choice(["", " ", "x", "ab cd " * 90])
            tree.edit(start, removed, inserted)
            text = text[:start] + inserted + text[start + removed:]
            assert (tree.text, tree.total) == (text, count([text])[0])
    edits = F.expr("array(struct(2L AS start, 1L AS removed, 'new words' AS inserted), NULL)")
    for row in count_after_edits(odd.withColumn("edits", edits), ranks_path()).collect():
        assert row.n_tokens == len(library.encode_ordinary(row.edited_text))
    assert count_after_edits(none.withColumn("edits", edits), ranks_path()).count() == 0
