"""Token ids in ORC files ordered by document, for stripe-parallel reads and pruned look-ups.

ORC run-length encodes the ids, keeps a row index per stripe and, here, a
Bloom filter on document ids, so a reader after a few documents skips stripes
and row groups by their metadata.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.encoding import text_encoder
from tillroll.session import stored

ROW_INDEX_STRIDE = 1000
SCHEMA = "doc_id long, token_ids array<int>"


def write_tokens(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode whole texts (null: empty), append ``end_id`` and store them in ascending order of id.

    Texts are ranged by document before they are encoded, so each text is
    encoded once and ids are never shuffled.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):  # ids take more room than the text
                part = batch.slice(at, 500)
                ids = [encoder.encode(text.as_py()) + end for text in part.column("text")]
                flat = np.frombuffer(b"".join(ids), np.int32)
                offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "token_ids"])

    (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, SCHEMA)
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.row.index.stride", ROW_INDEX_STRIDE)
        .orc(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents; filters on ``doc_id`` reach the files' indexes and Bloom filters."""
    return spark.read.schema(SCHEMA).orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    The files follow each other in document order.  They are read once; a few
    numbers per document are kept and added up within each file.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            flat, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
            checks = [zlib.crc32(flat[a:b]) for a, b in zip([0, *ends[:-1]], ends)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("file"), lists.value_lengths().cast(pa.int64()), pa.array(checks, pa.int64())],
                ["doc_id", "file", "n_tokens", "ids_crc32"],
            )

    tokens = read_tokens(spark, path).withColumn("file", F.input_file_name())
    sizes = stored(tokens.mapInArrow(digest, "doc_id long, file string, n_tokens long, ids_crc32 long"), "token-index")
    files = sizes.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file", F.coalesce(before, F.lit(0)).alias("_before"))
    earlier = F.sum("n_tokens").over(
        Window.partitionBy("file").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    )
    return sizes.join(files, "file").select(
        "doc_id", (F.col("_before") + F.coalesce(earlier, F.lit(0))).alias("start"), "n_tokens", "ids_crc32"
    )
