"""CLI entry point: ``python -m reelforge.llm JOB DATA_DIR [--out-dir DIR]``."""

from reelforge.__main__ import main
from reelforge.llm import queries

JOBS = {
    job.__name__: job
    for job in (
        queries.language_model_scores,
        queries.license_notices,
        queries.near_duplicates,
        queries.nearest_vectors,
        queries.piece_round_trip,
        queries.quality_scores,
        queries.quality_verdicts,
        queries.repeated_passages,
        queries.secret_findings,
        queries.source_mix,
    )
}

if __name__ == "__main__":
    main(jobs=JOBS)
