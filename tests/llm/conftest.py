"""Fixtures for the corpus tests. ``TOKENIZER_DIR`` points to the directory of vocabulary files."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formbook.llm.queries import training_vocabulary
from formbook.sources.literal import literal_table
from formbook.sources.scratch import materialize
from tests.llm.corpora import CLASHING_NAMES, DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS


@pytest.fixture(scope="session")
def stored(spark):
    """Return a factory that materializes rows as a few Parquet files, using ``DOCUMENTS_SCHEMA`` by default."""

    def materialize_rows(rows, ddl=DOCUMENTS_SCHEMA, extra_columns=()):
        rows = literal_table(spark, rows, StructType.fromDDL(ddl)).coalesce(3)
        return materialize(
            rows.select("*", *[F.lit("extra").alias(name) for name in extra_columns]),
            "given",
        )

    return materialize_rows


@pytest.fixture(scope="session")
def odd_docs(stored):
    """Documents with nulls in every column, empty and very long texts, duplicate rows and IDs, and column name collisions."""
    return stored(EDGE_CASE_DOCUMENTS, extra_columns=CLASHING_NAMES)


@pytest.fixture(scope="session")
def no_docs(stored):
    return stored([])


@pytest.fixture(scope="session")
def vocabulary():
    return training_vocabulary()
