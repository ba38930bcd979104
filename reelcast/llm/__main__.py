"""Run one report on a corpus: `python -m reelcast.llm REPORT DATA_DIR [--out FOLDER] [--local CORES]`."""

from __future__ import annotations

from reelcast.__main__ import main
from reelcast.llm import queries

REPORTS = [
    queries.language_model_scores,
    queries.repeated_passages,
    queries.page_texts,
    queries.packed_sequences,
    queries.source_mix,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.nearest_neighbours,
    queries.near_duplicates,
    queries.near_fingerprints,
    queries.archived_pages,
    queries.shared_prefixes,
    queries.benchmark_matches,
]

if __name__ == "__main__":
    main(jobs={report.__name__: report for report in REPORTS})
