"""``python -m martloom.llm <job> --tables <folder> --output <folder>``: run one operator over a corpus."""

import argparse
from collections.abc import Sequence

from martloom.llm import queries
from martloom.session import build_session

JOBS = {
    "mix": queries.source_mix,
    "licenses": queries.license_scan,
    "embedding-classes": queries.embedding_classes,
    "jaccard-classes": queries.jaccard_classes,
    "minhash-classes": queries.minhash_classes,
    "pack": queries.packed_sequences,
    "languages": queries.document_languages,
    "toxicity": queries.toxicity_scores,
    "token-counts": queries.token_counts,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="martloom.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--tables",
            required=True,
            help="the folder with documents.parquet and the others",
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result, as Parquet"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(f"martloom {args.job.__name__}"), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
