"""Command-line interface: ``python -m recordlens JOB INPUT_DIR OUTPUT_DIR``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

import recordlens
from recordlens import plans, streaming
from recordlens.plans.maps.palettes import Palette
from recordlens.session import build_session
from recordlens.settings import Study
from recordlens.sources.outputs import Outputs
from recordlens.streaming.sinks import Pace

Job = Callable[..., DataFrame]


def collect_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def find_jobs() -> dict[str, Job]:
    """Discover the historical-records jobs in modules named ``jobs``, keyed by job name."""
    module_names = [
        module_info.name
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return collect_jobs(
        *[import_module(name) for name in module_names if name.endswith(".jobs")]
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the historical-records jobs."""
    run_command(recordlens, find_jobs(), argv)


def run_command(
    package: ModuleType, jobs: dict[str, Job], argv: Sequence[str] | None
) -> None:
    """Run the selected job, write its result under ``results``, and show the first rows."""
    args = _build_parser(package, jobs).parse_args(argv)
    job = jobs[args.job]
    options = _get_job_options(job, args)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("recordlens").setLevel(logging.INFO)
    spark = build_session()
    result = job(spark, args.input_dir, **options)
    Outputs(spark, args.output_dir).replace_table(f"results/{args.job}", result).show()


def _build_parser(package: ModuleType, jobs: dict[str, Job]) -> argparse.ArgumentParser:
    """Build a subcommand per job, with help from its docstring and options from its signature."""
    parser = argparse.ArgumentParser(prog=package.__name__, description=package.__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.add_argument("input_dir", help="the folder with the input tables")
        command.add_argument(
            "output_dir", help="the folder for the job's outputs and its result"
        )
        params = inspect.signature(job).parameters
        if "published_dir" in params:
            command.add_argument(
                "--published", metavar="DIR", help="the folder of the point files"
            )
        if "study" in params:
            command.add_argument(
                "--study", metavar="FILE", help="a JSON file of study settings"
            )
        if "palette" in params:
            command.add_argument(
                "--palette", metavar="FILE", help="a JSON file of map colours"
            )
        if "pace" in params:
            command.add_argument(
                "--files-per-batch", type=int, help="the most files in one batch"
            )
            command.add_argument(
                "--interval", help="keep running, and look this often: '1 minute'"
            )
    return parser


def _get_job_options(job: Job, args: argparse.Namespace) -> dict[str, object]:
    params = inspect.signature(job).parameters
    options = {}
    if "output_dir" in params:
        options["output_dir"] = args.output_dir
    if "published_dir" in params:
        options["published_dir"] = args.published
    if "study" in params and args.study:
        options["study"] = Study.from_json(args.study)
    if "palette" in params and args.palette:
        options["palette"] = Palette.from_json(args.palette)
    if "pace" in params:
        options["pace"] = Pace(args.files_per_batch, args.interval)
    return options
