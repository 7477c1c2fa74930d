"""Run a corpus job from the command line: ``python -m mortgage_risk.llm JOB DATA_DIR``."""

from mortgage_risk.__main__ import main
from mortgage_risk.llm import queries

JOBS = (
    queries.best_fit_packing,
    queries.decontamination,
    queries.html_extraction,
    queries.jaccard_join,
    queries.license_scan,
    queries.line_dedup,
    queries.lm_scoring,
    queries.nearest_neighbours,
    queries.quality_classifier,
    queries.substring_dedup,
    queries.vector_codes,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS}, package="mortgage_risk.llm")
