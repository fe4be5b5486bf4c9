"""Jobs over a folder of tables: each applies one operator to a whole table.

They take the session and the folder with `documents.parquet` and `pages.parquet`.
Tokenizer files come from the folder that the environment variable TOKENIZER_DIR
names.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprank.llm.alignment import align_tokens, count_links, rate_links
from shoprank.llm.bpe import decode_column, encode_column
from shoprank.llm.language import fit_language_model, identify_languages
from shoprank.llm.lines import drop_common_lines, index_lines
from shoprank.llm.ngrams import fit_ngram_model, score_documents
from shoprank.llm.packing import pack_documents
from shoprank.llm.pseudonyms import pseudonymise
from shoprank.llm.quality import judge_quality
from shoprank.llm.simhash import near_duplicates
from shoprank.llm.warc import page_index, write_archives
from shoprank.session import fresh_dir
from shoprank.sources.tables import materialize

END_OF_DOCUMENT = 1


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def pseudonym_key(spark: SparkSession) -> str:
    """The secret in `spark.shoprank.pseudonymSecret`, a name that Spark leaves out of its logs. Where it is
    not set, a new one for each run: pseudonyms then agree within the run, and nobody can undo them."""
    return spark.conf.get("spark.shoprank.pseudonymSecret", None) or secrets.token_hex(16)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents' token ids, and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = decode_column(encode_column(documents(spark, data_dir).select("doc_id", "text"), ranks), ranks)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by format-preserving pseudonyms."""
    return pseudonymise(documents(spark, data_dir), pseudonym_key(spark))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near copies."""
    return near_duplicates(documents(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to WARC archives and returns what is read back."""
    folder = fresh_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return page_index(spark, folder)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of up to 2048 tokens."""
    return with_ids_digest(pack_documents(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.tiktoken"),
                                          END_OF_DOCUMENT))


def with_ids_digest(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics of all documents, and whether the filter keeps them."""
    return judge_quality(documents(spark, data_dir).select("doc_id", "text")).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document. The model learns from three quarters of the
    documents, chosen by a checksum of their id; `held_out` marks the others."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = documents(spark, data_dir)
    model = fit_language_model(docs.where(~held_out))
    return (identify_languages(docs.select("doc_id", "text"), model, score="score")
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents. The model learns from four fifths of them, chosen by a
    checksum of their id; `held_out` marks the others."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    docs = documents(spark, data_dir).select("doc_id", "text")
    model = fit_ngram_model(docs.where(~held_out))
    return (score_documents(docs, model)
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                    F.lit(int(model.tokens)).cast("long").alias("train_tokens"), "base_score", "score"))


def without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents without the lines that ten documents or more share."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return (drop_common_lines(docs, index_lines(docs))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' tokens by two tokenizers, aligned: sizes, a digest of the groups of tokens that cover
    the same bytes, and how common the linked pairs of ids are in the corpus."""
    aligned = align_tokens(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.tiktoken"),
                           tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = materialize(aligned.withColumn("groups_sha256", digest).drop("groups")
                          .withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    rated = rate_links(aligned, materialize(count_links(aligned), "link-counts"), "row")
    return (aligned.drop("links").join(rated, "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))
