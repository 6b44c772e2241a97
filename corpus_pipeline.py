"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept and
the folder of the other tables.  All but the last return documents with their
columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontaminate import benchmark_leaks
from tillroll.llm.encoding import tokenizer_path
from tillroll.llm.jobs import ACCEPTED_QUALITY, END_ID
from tillroll.llm.language import identify_languages
from tillroll.llm.ngram_join import similar_texts
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality import fit_quality, quality_score
from tillroll.session import fresh_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.7."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score(F.col("text"), model, spark) >= ACCEPTED_QUALITY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text and those whose language stays unclear."""
    found = identify_languages(docs, out="_identified_language")
    return found.where("_identified_language.accepted").drop("_identified_language")


def keep_one_of_each_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each class of exact and near copies, keep the document with the smallest id.

    A row that repeats both id and text stays once; documents without text all stay.
    """
    copies = similar_texts(docs).where("class_id <> doc_id").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    # Ids are checked on their own first, so that texts are shuffled only if some id repeats.
    repeated = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    leaks = benchmark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack the remaining documents into sequences of at most 4,096 tokens."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), END_ID)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language identification", keep_known_languages),
    ("n-gram similarity join", keep_one_of_each_text),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
