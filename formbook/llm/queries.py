"""Queries that run the corpus operators on the full tables in a data directory, with production settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.llm import personal_data, secret_scan, toxicity
from formbook.llm.clustering import cluster_embeddings
from formbook.llm.corpus import (
    read_blocked_urls,
    read_documents,
    read_embeddings,
    read_labels,
    read_pages,
)
from formbook.llm.fingerprints import fingerprint_documents
from formbook.llm.katz_scoring import train_and_score
from formbook.llm.near_duplicates import find_near_duplicates
from formbook.llm.packing import pack_documents
from formbook.llm.periodic_runs import find_periodic_runs
from formbook.llm.piece_encoding import decode_ids, encode_documents
from formbook.llm.piece_model import PieceModel
from formbook.llm.quality import assess_quality
from formbook.llm.spans import count_kind, format_spans
from formbook.llm.token_shards import describe_sequences, write_token_shards
from formbook.llm.tokens import Vocabulary, tokenizer_file
from formbook.llm.url_filter import classify_urls

TRAINING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
PIECE_MODEL = "piece_bpe_32k.model"
LANGUAGE_MODEL_FOLDS = 7

# DuckDB equivalent of ``language_model_scores``, without the backoff columns. Requires ``crc32``.
ADD_ONE_SCORES_SQL = r"""
WITH texts AS (
  SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
), tokens AS (
  SELECT doc_id, held_out, unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || ['']) AS token
  FROM texts
), counts AS (
  SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), sizes AS (
  SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS distinct_tokens FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + distinct_tokens + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), sizes
GROUP BY ALL
"""


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint per document for estimating pairwise similarity."""
    return fingerprint_documents(read_documents(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark pages as blocked if their URL matches a ``url`` in ``blocked_urls`` after normalisation."""
    classified_df = classify_urls(
        read_pages(spark, data_dir), read_blocked_urls(spark, data_dir)
    )
    return classified_df.select("page.page_id", "canonical_url", "verdict")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the quality rules."""
    count_fields = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return assess_quality(read_documents(spark, data_dir)).select(
        "document.doc_id",
        *[f"counts.{name}" for name in count_fields],
        "base_failed",
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document; the counts and digest exclude obfuscated matches."""
    findings_df = personal_data.find_personal_data(read_documents(spark, data_dir))
    plain_spans = F.filter("personal_data", lambda span: ~span.disguised)
    return _span_report(findings_df, "personal_data", plain_spans, personal_data.KINDS)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document; the counts and digest cover only known patterns."""
    findings_df = secret_scan.find_secrets(read_documents(spark, data_dir))
    pattern_spans = F.filter("secrets", lambda span: span.kind != secret_scan.ENTROPY)
    return _span_report(
        findings_df,
        "secrets",
        pattern_spans,
        [rule.kind for rule in secret_scan.SECRET_PATTERNS],
    )


def _span_report(
    findings_df: DataFrame, spans_col: str, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    return findings_df.select(
        "doc_id",
        *[count_kind(base_spans, kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col(spans_col)).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest id and the size of each document's cluster of exact and near duplicates."""
    return find_near_duplicates(read_documents(spark, data_dir))


def corpus_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the labelled documents that are not held out."""
    labels = read_labels(spark, data_dir).filter(~_is_held_out())
    return toxicity.train_toxicity_model(read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels in the 25% ``held_out`` split are not used in training."""
    model = corpus_toxicity_model(spark, data_dir)
    return toxicity.score_toxicity(read_documents(spark, data_dir), model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def _is_held_out(folds: int = 4) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(2)


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document and check whether its ids round-trip to the original text."""
    model = PieceModel.from_file(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    return encode_documents(read_documents(spark, data_dir), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_pieces"),
        (F.xxhash64(decode_ids(F.col("ids"), model)) == F.col("text_hash")).alias(
            "round_trip"
        ),
        "ids",
    )


def training_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the tokenizer used to build training sequences."""
    return Vocabulary.from_file(
        tokenizer_file(TRAINING_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all document chunks into as few training sequences as possible."""
    return pack_documents(
        read_documents(spark, data_dir), training_vocabulary(tokenizer_dir)
    )


def token_shard_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as binary shards, then read them back and summarise each sequence."""
    docs = read_documents(spark, data_dir)
    vocabulary = training_vocabulary(tokenizer_dir)
    return describe_sequences(write_token_shards(docs, vocabulary, output_dir))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's cluster, distance, cluster and total inertia, and centroid digest."""
    clustering = cluster_embeddings(read_embeddings(spark, data_dir))
    inertia = clustering.assignments.agg(F.sum("distance")).first()[0]
    cluster_stats_df = clustering.clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(inertia).cast("long").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    # Small enough to broadcast: one row per centroid.
    joined_df = clustering.assignments.join(F.broadcast(cluster_stats_df), "cluster")
    return joined_df.select(
        *clustering.assignments.columns, *cluster_stats_df.columns[1:]
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained without the ``held_out`` fold (one of seven)."""
    is_held_out = _is_held_out(LANGUAGE_MODEL_FOLDS)
    model, scored_df = train_and_score(read_documents(spark, data_dir), ~is_held_out)
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def periodic_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's runs of repeated words, and its text with those runs collapsed."""
    return find_periodic_runs(read_documents(spark, data_dir)).select(
        "doc_id", "runs", "collapsed"
    )
