"""CLI for running a single operator: ``python -m wordloom.llm JOB DATA_DIR``."""

import argparse
import inspect

from wordloom.llm import jobs
from wordloom.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.web_archive,
        jobs.page_texts,
        jobs.document_languages,
        jobs.quality_verdicts,
        jobs.near_duplicates,
        jobs.passage_dedup,
        jobs.benchmark_overlap,
        jobs.section_token_counts,
        jobs.token_shards,
        jobs.packed_pieces,
    )
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wordloom.llm")
    subparsers = parser.add_subparsers(required=True, metavar="job", dest="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, help=job.__doc__)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--result", help="write the result to this new folder as Parquet"
        )
        if "output_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "output_dir", help="a new folder for the job's files"
            )
    args = vars(parser.parse_args(argv))
    job = JOBS[args.pop("job")]
    result_dir = args.pop("result")
    result = job(build_session(), **args)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=100)


if __name__ == "__main__":
    main()
