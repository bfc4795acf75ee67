"""Command-line interface: ``python -m wordloom`` or ``spark-submit wordloom/__main__.py``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable
from dataclasses import replace
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from wordloom.config import MODES, AppConfig
from wordloom.jobs import (
    corpus,
    embeddings,
    examples,
    files,
    generation,
    monitoring,
    scoring,
    streams,
    training,
    windows,
)
from wordloom.session import build_session
from wordloom.sources.tables import read_table_stream, create_small_table
from wordloom.sources.versions import replace_table


def _discover_jobs(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


BATCH_JOBS = _discover_jobs(
    corpus, embeddings, windows, examples, training, scoring, generation, monitoring
)
STREAM_JOBS = _discover_jobs(streams)


def main(argv: list[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if "config" in arguments:
        try:
            arguments.config = AppConfig.from_toml(
                arguments.config.read_text(), arguments.mode
            )
        except (OSError, TypeError, ValueError) as error:
            parser.error(f"cannot use {arguments.config}: {error}")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wordloom").setLevel(logging.INFO)
    result_df = arguments.command(build_session(), arguments)
    if arguments.result:
        replace_table(result_df, arguments.result)
    else:
        result_df.show(truncate=100)


def _from_files(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if arguments.prompts:
        prompts_df = spark.read.parquet(arguments.prompts)
    else:
        prompt_rows = list(enumerate(arguments.prompt))
        prompts_df = create_small_table(
            spark, prompt_rows, "prompt_id bigint, prompt string"
        )
    return arguments.job(spark, arguments.config, prompts_df)


def _option(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_job_kwargs(job: Callable, options: list[tuple[str, object]]) -> dict:
    """Convert options to keyword arguments for ``job``.

    A JSON object overrides fields of the parameter's default dataclass, such as a ``Schedule``.
    """
    parameters = inspect.signature(job).parameters
    defaults = {
        name: p.default for name, p in parameters.items() if p.default is not p.empty
    }
    if unknown := dict(options).keys() - defaults.keys():
        raise SystemExit(
            f"{job.__name__} has no option {min(unknown)}, only {list(defaults)}"
        )
    return {
        name: replace(defaults[name], **value) if isinstance(value, dict) else value
        for name, value in options
    }


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = BATCH_JOBS[arguments.job]
    job_kwargs = _build_job_kwargs(job, arguments.option)
    if arguments.output_dir:
        if "output_dir" not in inspect.signature(job).parameters:
            raise SystemExit(
                f"{arguments.job} stores nothing but its result; use --result"
            )
        job_kwargs["output_dir"] = arguments.output_dir
    return job(spark, arguments.data_dir, **job_kwargs)


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job_factory = STREAM_JOBS[arguments.job]
    job_kwargs = _build_job_kwargs(job_factory, arguments.option)
    job = job_factory(spark, arguments.data_dir, arguments.output_dir, **job_kwargs)
    trigger = (
        {"availableNow": True}
        if arguments.once
        else {"processingTime": arguments.every}
    )
    stream_df = read_table_stream(spark, arguments.inbox, job.source_table)
    job.start(stream_df, **trigger).awaitTermination()
    return job.result()


def _format_job_list(jobs: dict[str, Callable]) -> str:
    summaries = (
        f"  {name:32}{job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    return "\n".join(["jobs:", *summaries]).replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wordloom")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, help_text: str, jobs: dict | None = None, **defaults):
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            epilog=_format_job_list(jobs) if jobs else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--result", help="store the result table here instead of showing it"
        )
        if jobs:
            subparser.add_argument("job", choices=jobs, metavar="job")
            subparser.add_argument("data_dir", help="the folder of input tables")
            option_kwargs = {
                "action": "append",
                "default": [],
                "type": _option,
                "metavar": "NAME=VALUE",
            }
            subparser.add_argument(
                "--option", help="a setting, such as with_vectors=true", **option_kwargs
            )
        subparser.set_defaults(**defaults)
        return subparser

    for name, help_text, job in [
        ("train", "train on text files and continue prompts", files.train_and_generate),
        ("generate", "continue prompts with the trained model", files.generate),
    ]:
        file_parser = add_command(
            name, help_text, command=_from_files, job=job, mode=MODES[0]
        )
        file_parser.add_argument(
            "config", type=Path, help="a TOML file like conf/wordloom.toml"
        )
        mode_group = file_parser.add_mutually_exclusive_group()
        for mode in MODES:
            mode_kwargs = {"dest": "mode", "action": "store_const", "const": mode}
            mode_group.add_argument(
                f"--{mode}", help=f"use [paths.{mode}]", **mode_kwargs
            )
        prompt_group = file_parser.add_mutually_exclusive_group()
        prompt_group.add_argument(
            "--prompt", action="append", default=[], help="a text to continue"
        )
        prompt_group.add_argument(
            "--prompts", help="a Parquet table of (prompt_id, prompt)"
        )

    run_parser = add_command("run", "run a batch job", BATCH_JOBS, command=_run)
    run_parser.add_argument(
        "--output-dir", help="where the job keeps its model, table or files"
    )

    stream_parser = add_command(
        "stream", "run a streaming job", STREAM_JOBS, command=_stream
    )
    stream_parser.add_argument("inbox", help="the folder in which Parquet files arrive")
    stream_parser.add_argument(
        "output_dir", help="where the job keeps its tables and its progress"
    )
    stream_parser.add_argument(
        "--every", default="1 minute", help="the time between two batches"
    )
    stream_parser.add_argument(
        "--once", action="store_true", help="stop when the inbox is worked off"
    )
    return parser
