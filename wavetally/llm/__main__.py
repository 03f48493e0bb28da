"""CLI entry point: ``python -m wavetally.llm JOB FOLDER [options]``."""

from wavetally.cli import main
from wavetally.llm import jobs

TOPICS = {
    "Score documents": (jobs.document_languages, jobs.document_quality),
    "Find copies": (
        jobs.near_duplicates,
        jobs.repeated_passages,
        jobs.document_fingerprints,
    ),
    "Find what must not be trained on": (
        jobs.secret_findings,
        jobs.benchmark_overlap,
        jobs.url_verdicts,
    ),
    "Assemble and archive": (jobs.source_mixture, jobs.archive_pages),
}

if __name__ == "__main__":
    main(topics=TOPICS)
