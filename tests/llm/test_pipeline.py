"""The pipeline's stages on made-up documents."""

import random

import corpus_pipeline as pipeline


def test_stages_keep_clean_documents(spark):
    rnd = random.Random(1)
    clean = [" ".join("".join(rnd.choice("abcdefgh") for _ in range(5)) for _ in range(80)) for _ in range(10)]
    texts = clean + [clean[0], clean[1] + " end", None, "", "short", "### " * 100]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    columns = docs.columns
    for name, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == columns, name
    assert sorted(r.doc_id for r in docs.collect()) == list(range(10))
    packed = pipeline.pack_sequences(spark, docs, "")
    assert {r.doc_id for r in packed.collect()} == set(range(10))


def test_one_row_of_each_group_whatever_the_ids(spark):
    rnd = random.Random(2)
    texts = [" ".join("".join(rnd.choice("abcdefgh") for _ in range(5)) for _ in range(80)) for _ in range(5)]
    # repeated rows, one id for two texts, a text without an id, and one with and without
    table = [(7, texts[0]), (7, texts[0]), (3, texts[1]), (3, texts[2]), (None, texts[3]), (None, texts[3]), (None, texts[4]), (9, texts[4])]
    docs = spark.createDataFrame(table, "doc_id long, text string").repartition(3)
    kept = pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(7, texts[0]), (3, texts[1]), (3, texts[2]), (None, texts[3]), (9, texts[4])], key=str)


def prose(rnd, letters, n=90):
    return " ".join("".join(rnd.choice(letters) for _ in range(rnd.randint(3, 7))) for _ in range(n))


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_columns_of_any_name_come_through(spark):
    rnd = random.Random(3)
    names = ["document", "row", "order", "_found", "_words", "_predicted", "_bits", "n_words", "kept", "_row", "found", "key",
             "language", "sure", "a b", "x.y"]
    rows = [(i, prose(rnd, "abcdefgh"), "en", *[f"{name} {i}" for name in names]) for i in range(6)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", *names])
    for name, stage in pipeline.STAGES[:-1]:
        assert sorted(map(tuple, stage(spark, docs, "").collect())) == rows, name


def test_clean_documents_stay_without_labels_or_ids(spark):
    rnd = random.Random(4)
    texts = [prose(rnd, "abcdefgh") for _ in range(12)]
    for ids, lang in ((range(12), None), ([None] * 12, "en"), ([5] * 12, "en"), ([None] * 12, None)):
        docs = spark.createDataFrame([(i, text, lang, "s", 1) for i, text in zip(ids, texts)], SCHEMA)
        for name, stage in pipeline.STAGES[:-1]:
            assert stage(spark, docs, "").count() == 12, (name, lang)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for name, stage in pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0, name


def test_unknown_language_is_rejected_and_known_ones_stay(spark):
    rnd = random.Random(5)
    languages = {"en": "abcdefgh", "ru": "абвгдежз", "el": "αβγδεζηθ"}
    known = [(i, prose(rnd, letters), lang, "s", 1) for lang, letters in languages.items() for i in range(60)]
    unknown = [(1000 + i, prose(rnd, "אבגדהוזח"), None, "s", 1) for i in range(3)]
    kept = pipeline.keep_known_languages(spark, spark.createDataFrame(known + unknown, SCHEMA), "").collect()
    assert sorted(row.doc_id for row in kept) == sorted(row[0] for row in known)
