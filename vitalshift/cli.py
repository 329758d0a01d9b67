"""Command-line interface with one subcommand per job, each with its own options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from vitalshift.plans.lineage import BOUNDARY_CONFIG_KEY, DETECTED, HAND_KEPT
from vitalshift.registry import JOBS
from vitalshift.session import build_session

# Each option is added only to jobs that have a parameter with the same name.
JOB_OPTIONS = {
    "output_dir": {
        "help": "folder for the job's tables and exports; default: a new one under spark.checkpoint.dir"
    },
    "mart_dir": {"help": "folder in which marts are looked for and built"},
    "select": {
        "nargs": "+",
        "metavar": "MODEL",
        "help": "models or layers (staging, marts); default: all",
    },
    "skip_exports": {
        "action": "store_true",
        "help": "leave out the two loads of phone exports",
    },
    "files_per_batch": {
        "type": int,
        "help": "the most files of a feed in one batch; default: all that are new",
    },
    "tokenizer_dir": {
        "help": "folder with the vocabulary files; default: TOKENIZER_DIR"
    },
}


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="vitalshift", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument("--master", help="Spark master; default: as submitted")
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        subparser.add_argument(
            "--boundaries",
            choices=[HAND_KEPT, DETECTED],
            help="which regime boundaries to use",
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new Parquet folder, not the screen",
        )
        for parameter in sorted(
            inspect.signature(job).parameters.keys() & JOB_OPTIONS.keys()
        ):
            flag = f"--{parameter.replace('_', '-')}"
            subparser.add_argument(
                flag, default=argparse.SUPPRESS, **JOB_OPTIONS[parameter]
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the selected job, then write its result to Parquet or show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    master = options.pop("master")
    save_path = options.pop("save")
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    if boundaries := options.pop("boundaries"):
        spark_conf[BOUNDARY_CONFIG_KEY] = boundaries
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vitalshift").setLevel(logging.INFO)
    result_df = job(build_session(master, spark_conf), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=40)
