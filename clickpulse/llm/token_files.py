"""Token ids of documents as Parquet files that can be read in part.

The files hold one row per document in ascending doc_id order: its metadata,
its token count, where its ids start in the file, and the ids as a list
column. Ids are dictionary encoded and packed to the bits that the vocabulary
needs; ids of documents and offsets are delta encoded. Row groups and pages
are kept small and carry indexes, so a reader takes single documents, or the
metadata alone, without the rest of the ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickpulse.llm.encoding import PieceEncoder, tokenizer_json
from clickpulse.llm.words import slices, small_batches
from clickpulse.session import work_dir
from clickpulse.sources.tables import table_path

VOCABULARY = "word_bpe_49k.json"
END_ID = 1

_OWN = "file_no int, start_in_file long, n_tokens long, ids array<int>"

FILE_LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",  # delta encoding for integers outside a dictionary
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#start_in_file": "false",
    "parquet.dictionary.page.size": str(1 << 20),  # room for every id of a vocabulary of up to 262,144
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
}


def _in_id_order(docs: DataFrame, files: int) -> DataFrame:
    """Deal rows to ``files`` ranges of doc_id, nulls first, each sorted.

    The ranges come from the id column alone; ``repartitionByRange`` would read
    the texts a second time to sample them.
    """
    cuts = sorted(set(docs.approxQuantile("doc_id", [i / files for i in range(1, files)], 0.1 / files))) if files > 1 else []
    below = F.size(F.filter(F.array(*[F.lit(int(c)) for c in cuts]), lambda cut: cut < F.col("doc_id"))) if cuts else F.lit(0)
    part = F.when(F.col("doc_id").isNull(), F.lit(0)).otherwise(below)
    return docs.repartitionById(files, part.cast("int")).sortWithinPartitions("doc_id")


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID, files: int | None = None) -> None:
    """Encode the ``text`` of every row and write the ids, closed by ``end_id``, to ``path``.

    ``docs`` needs an integer ``doc_id`` and a ``text``; its other columns are
    written as metadata, but for those with a name that the files or their
    reader use themselves. A null text is written as an empty one: only the end id. Rows
    that repeat a doc_id are all written, one after the other. ``files``
    defaults to the session's number of shuffle partitions.
    """
    spark = docs.sparkSession
    small_batches(spark)
    own = StructType.fromDDL(_OWN)
    kept = [c for c in docs.columns if c not in ("text", "start", *own.names)]
    schema = StructType([*docs.select(*kept).schema.fields, *own.fields])
    shared = spark.sparkContext.broadcast(tokenizer_json(tokenizer_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.shared(shared.value)
        file_no, start = TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text"):
            ids, at = encoder.encode(batch.column("text"))
            ids = np.insert(ids, at[1:], end_id)
            at = at + np.arange(len(at))
            yield pa.record_batch(
                [
                    *(batch.column(c) for c in kept),
                    pa.array(np.full(batch.num_rows, file_no, dtype=np.int32)),
                    pa.array(start + at[:-1]),
                    pa.array(np.diff(at)),
                    pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids.astype(np.int32))),
                ],
                schema.names,
            )
            start += int(at[-1])

    ordered = _in_id_order(docs.select(*kept, "text"), files or int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered.mapInArrow(encode, schema).write.options(**FILE_LAYOUT).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of token files, with ``start``: the ids of all documents before, over all files.

    Only the columns that a query uses are read, so metadata costs no ids.
    """
    rows = spark.read.parquet(path)
    sizes = rows.groupBy("file_no").agg(F.max(F.col("start_in_file") + F.col("n_tokens")).alias("size"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    offsets = sizes.select("file_no", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("_before"))
    return rows.join(F.broadcast(offsets), "file_no").withColumn("start", F.col("_before") + F.col("start_in_file")).drop("_before")


def with_checksum(tokens: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``n_tokens`` of token rows, with the CRC-32 of the ids as little-endian 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values = np.ascontiguousarray(ids.values.to_numpy(), dtype="<u4").view(np.uint8)
            at = (4 * ids.offsets.to_numpy()).tolist()
            sums = np.array([zlib.crc32(values[low:high]) for low, high in zip(at, at[1:])], dtype=np.int64)
            yield pa.record_batch([*batch.columns[:3], pa.array(sums)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select(F.col("doc_id").cast("long"), "start", "n_tokens", "ids").mapInArrow(
        check, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def token_file_index(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the documents' token files and return, read back from them, each document's place, size and checksum."""
    path = work_dir(spark, "token-files")
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    write_token_files(docs, path, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return with_checksum(read_token_files(spark, path))
