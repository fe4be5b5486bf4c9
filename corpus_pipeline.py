"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. Results are written
as Parquet to the shared checkpoint folder and read again, so that a lost executor
or a stopped job costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprank.llm import jobs
from shoprank.llm.language import UNDETERMINED, fit_language_model, identify_languages
from shoprank.llm.packing import pack_documents
from shoprank.llm.pseudonyms import pseudonymise
from shoprank.llm.quality import judge_quality
from shoprank.llm.simhash import near_duplicates
from shoprank.llm.text import boxed, unboxed
from shoprank.sources.tables import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without letters and those whose language cannot be told.

    If no document has a language to learn from, all those with letters stay."""
    model, rows = fit_language_model(docs), boxed(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(rows, model, prediction="language", score="sure")
    return unboxed(found.where((F.col("language") != UNDETERMINED) & (F.col("sure") >= model.least_score)), docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return unboxed(judge_quality(boxed(docs)).where("kept"), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of every group of near copies: that with the smallest id, or one of them if several
    have it. Rows without an id come last.

    Ids may repeat or be null, so rows are told apart by a number of their own. It is written first, as it
    would change if the rows were read again in another order."""
    rows = materialize(boxed(docs).withColumn("row", F.monotonically_increasing_id()), "numbered-rows")
    order = F.struct(F.col("document.doc_id").isNull().alias("last"), "document.doc_id", "row")
    groups = near_duplicates(rows.select("text", order.alias("order")), key="order")
    first = groups.where("order.row = component_id.row").select("order.row")
    return unboxed(rows.join(first, "row", "left_semi"), docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by pseudonyms."""
    return pseudonymise(docs, jobs.pseudonym_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences, one row per piece."""
    return pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.tiktoken"), jobs.END_OF_DOCUMENT)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in `sf_dir`; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
