"""One function per operator that applies it to the tables in a folder.

Every function takes the session and the folder that holds
``<table>.parquet``, reads whole tables and returns the full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import (
    decontaminate,
    domain_loss,
    language,
    ngram_join,
    packing,
    pieces,
    quality,
    reply_trees,
    role_repair,
    token_store,
    vector_search,
    warc,
)
from tillroll.llm.encoding import tokenizer_path
from tillroll.llm.turns import joined_sha256
from tillroll.session import fresh_dir

END_ID = 2
ACCEPTED_QUALITY = 0.7


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def dialogue_likeness(spark: SparkSession, root: str) -> DataFrame:
    """How much more each document reads like the conversations than like documents at large."""
    return domain_loss.cross_entropy_difference(_table(spark, root, "documents"), _table(spark, root, "conversations"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's class of near copies (five-word shingles, similarity 0.8) and its links."""
    return ngram_join.similar_texts(_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others, in units of 1/1024."""
    vectors = _table(spark, root, "embeddings")
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("long"))
    vectors = vectors.select("vec_id", F.when(fine, whole).alias("embedding"))
    return vector_search.top_inner_products(vectors, F.col("vec_id") % 100 == 0, k=10)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out to measure it."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = quality.fit_quality(docs, _table(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED_QUALITY).cast("int"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC archives and list the records that the archives then hold."""
    files = warc.write_archives(_table(spark, root, "pages"), fresh_dir(spark, "archives"), "page_id", "url", "html")
    return warc.read_archives(spark, files).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "target_uri"
    )


def leaked_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, word for word or reworded."""
    return decontaminate.benchmark_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of at most 4,096 tokens; ids are returned as checksums."""
    pieces = packing.pack_documents(_table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"), END_ID)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_length"
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, from its text, its declared language and its source."""
    return language.identify_languages(_table(spark, root, "documents")).select("doc_id", "identified.*")


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every web page, from its visible text, the language in its markup and its host."""
    html = F.col("html")
    pages = _table(spark, root, "pages").select(
        "page_id",
        F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ").alias("text"),
        F.regexp_extract(html, r"(?is)<html\b[^>]*\slang\s*=\s*[\"']?([a-z-]+)", 1).alias("declared"),
        F.nullif(F.lower(F.regexp_extract("url", r"^[A-Za-z]+://([^/:?#]+)", 1)), F.lit("")).alias("host"),
    )
    return language.identify_languages(pages, declared_col="declared", host_col="host").select("page_id", "declared", "host", "identified.*")


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents into ORC files and index what the files hold."""
    path = fresh_dir(spark, "tokens")
    token_store.write_tokens(_table(spark, root, "documents"), path, tokenizer_path("byte_bpe_50k.json"), END_ID)
    return token_store.token_index(spark, path)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations given by turn, and return digests of what the formatted texts hold.

    Each turn answers the one before it.  Rows with the same turn number follow
    each other by role and text.
    """
    turn = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    messages = conversations.select(
        F.col("conv_id").alias("tree_id"), turn.cast("long").alias("message_id"),
        F.when(turn > 1, turn - 1).cast("long").alias("parent_id"), F.lit(0.0).alias("score"), "role", "text",
    )
    texts = reply_trees.format_conversations(reply_trees.best_branches(messages))
    turns = reply_trees.read_turns(F.col("formatted"))
    learned = reply_trees.learned_text(F.col("formatted"), F.col("loss_spans"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return texts.select("tree_id", "formatted", turns.alias("turns"), learned.alias("learned")).select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def repaired_conversations(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation, with a digest of its repaired messages.

    ``conversations`` (``conv_id``) names all of them, as some may have no messages.
    ``gaps`` counts the turn numbers that are missing between the first and the last.
    """
    turns = role_repair.checked_turns(messages)
    path = fresh_dir(turns.sparkSession, "repairs")
    role_repair.find_repairs(turns).write.parquet(path)
    repairs = turns.sparkSession.read.parquet(path)
    faults = turns.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
    )
    lines = role_repair.repaired_turns(turns, repairs).select("conv_id", "step", F.concat_ws(":", "role", "text").alias("line"))
    digests = joined_sha256(lines, ["conv_id"], ["step"], "line", "\n")
    found = conversations.distinct().join(faults.join(repairs, "conv_id"), "conv_id", "left").join(digests, "conv_id", "left")
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return found.select(
        "conv_id",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece tokens of all documents and the texts that they decode to, as digests."""
    model = tokenizer_path("piece_bpe_32k.model")
    tokens = pieces.encode_pieces(_table(spark, root, "documents"), model)
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(pieces.decoded_text("token_ids", model), 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("byte_ends", F.lit(-1)), F.lit(0)).alias("covered_bytes"),
    )
