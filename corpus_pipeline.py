"""Convert raw documents into packed training sequences, materializing each stage.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Every stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the input columns. Null
text is treated as empty. Very long documents are evaluated whole and split into pieces for packing.
Other columns may be null or have any name, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from formbook.llm.corpus import read_documents
from formbook.llm.near_duplicates import drop_near_duplicates
from formbook.llm.packing import pack_documents
from formbook.llm.quality import drop_low_quality
from formbook.llm.queries import corpus_toxicity_model, training_vocabulary
from formbook.llm.secret_scan import redact_secrets
from formbook.llm.toxicity import drop_toxic
from formbook.session import build_session
from formbook.sources.scratch import RollingScratch, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty, very short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled data in ``sf_dir``."""
    return drop_toxic(docs, corpus_toxicity_model(spark, sf_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated rows and exact or near-duplicate texts, keeping the lowest id per group."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each piece's token ids a position in a training sequence."""
    return pack_documents(docs, training_vocabulary(), with_ids=True)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("near_duplicates", keep_one_copy),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``; each reads the Parquet output of the previous stage.

    A stage's intermediate tables are cleaned up once the next stage has been materialized.
    """
    docs = read_documents(spark, sf_dir)
    scratch = RollingScratch(spark)
    for name, stage in STAGES:
        with scratch.step():
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
