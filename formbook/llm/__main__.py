"""CLI entry point for the corpus jobs: ``python -m formbook.llm JOB --data-dir FOLDER``."""

from formbook.cli import main
from formbook.llm import queries

_JOBS = (
    queries.document_fingerprints,
    queries.quality_verdicts,
    queries.personal_data_report,
    queries.near_duplicate_classes,
    queries.page_verdicts,
    queries.toxicity_scores,
    queries.secret_report,
    queries.sentencepiece_ids,
    queries.packed_pieces,
    queries.token_shard_sequences,
    queries.embedding_clusters,
    queries.language_model_scores,
    queries.periodic_run_report,
)

JOBS = {job.__name__: job for job in _JOBS}

if __name__ == "__main__":
    main(jobs=JOBS)
