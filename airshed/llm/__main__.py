"""CLI entry point for corpus jobs: `python -m airshed.llm JOB --input FOLDER --output FOLDER`."""

from airshed.cli import Program, main
from airshed.llm import jobs

CORPUS_APP = Program(
    "airshed.llm",
    "Jobs that prepare a text corpus for training.",
    {
        "filters": (
            jobs.quality_scores,
            jobs.toxicity_scores,
            jobs.license_report,
            jobs.url_verdicts,
            jobs.pseudonymised_documents,
        ),
        "similarity": (
            jobs.exact_copy_groups,
            jobs.simhash_groups,
            jobs.nearest_embeddings,
        ),
        "tokens": (jobs.bpe_round_trip, jobs.packed_pieces, jobs.training_sequences),
    },
    ("documents", "labels", "embeddings", "pages"),
)

if __name__ == "__main__":
    main(program=CORPUS_APP)
