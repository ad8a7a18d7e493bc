"""Apply a text operator to the documents in a data directory and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from clickstrata.llm.classifier import quality_scores
from clickstrata.llm.decontamination import benchmark_overlap
from clickstrata.llm.divergence import language_divergence
from clickstrata.llm.packing import training_sequences
from clickstrata.llm.passages import deduplicated_passages
from clickstrata.llm.pitman_yor import language_model_scores
from clickstrata.llm.simhash import simhash_components
from clickstrata.llm.surrogates import pseudonymized_documents
from clickstrata.session import open_session

JOBS = (
    language_divergence,
    quality_scores,
    simhash_components,
    deduplicated_passages,
    benchmark_overlap,
    pseudonymized_documents,
    language_model_scores,
    training_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line. Existing output is never overwritten."""
    parser = argparse.ArgumentParser(
        prog="python -m clickstrata.llm", description=__doc__
    )
    commands = parser.add_subparsers(metavar="job", required=True)
    for job in JOBS:
        subparser = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("data_dir", help="the folder with documents.parquet")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(open_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
