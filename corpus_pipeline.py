"""From raw documents to token files: the stages that prepare a training corpus.

Each stage takes the documents that its predecessor kept and works on all of
them. ``run`` writes the result of each stage and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.components import stored
from clickpulse.llm.decontamination import remove_benchmark_passages
from clickpulse.llm.line_quality import GOOD_FROM, score_quality, train_line_model
from clickpulse.llm.mixing import mixed_documents
from clickpulse.llm.ngram_join import ngram_jaccard_join
from clickpulse.llm.token_files import VOCABULARY, read_token_files, write_token_files
from clickpulse.session import work_dir
from clickpulse.sources.tables import table_path


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose lines look bad to a model learned from the ``labels`` table.

    Labels of one class only, or none, teach nothing; all documents stay then.
    """
    model = train_line_model(docs, spark.read.parquet(table_path(data_dir, "labels")))
    if not model.fitted:
        return docs
    return score_quality(docs, model).where(F.col("score") >= GOOD_FROM).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest doc_id."""
    groups = ngram_jaccard_join(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of the ``benchmark`` table out of the texts."""
    return remove_benchmark_passages(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and cut documents until the sources have their target weights."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the mix as token files and return their rows: metadata, place and token ids."""
    path = work_dir(spark, "corpus-tokens")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return read_token_files(spark, path)


STAGES = [
    ("quality", keep_good_text),
    ("near copies", keep_one_copy),
    ("benchmarks", cut_benchmarks),
    ("mix", mix),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the token rows."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
