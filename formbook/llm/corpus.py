"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from formbook.sources import files
from formbook.sources.landed import table_path

_SMALL_TABLE_BYTES = 64 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.

    A small table with fewer files than cores is repartitioned across all cores; others are read as is.
    """
    path = table_path(data_dir, "documents")
    docs = spark.read.parquet(path)
    cores = spark.sparkContext.defaultParallelism
    if (
        len(docs.inputFiles()) < cores
        and files.total_bytes(spark, path) < _SMALL_TABLE_BYTES
    ):
        return docs.repartition(cores)
    return docs


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 0/1 ``quality`` and ``toxic`` labels for a subset of documents, keyed by ``doc_id``."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(table_path(data_dir, "pages"))


def read_blocked_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the blocklist, with one ``url`` per row."""
    return spark.read.parquet(table_path(data_dir, "blocked_urls"))
