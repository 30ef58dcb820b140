"""Run a plan from the command line: ``python -m foldspar <plan> <data_dir> <output_dir>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame

from foldspar import plans, streaming
from foldspar.session import build_session
from foldspar.sources import storage

type Plans = Mapping[str, Callable[..., DataFrame]]

PREVIEW_ROWS = 10


def discover_plans() -> Plans:
    """Return the functions registered in ``PLANS`` across the ``plans`` and ``streaming`` packages, keyed by name."""
    modules = [
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return {
        plan.__name__: plan
        for module in modules
        for plan in getattr(module, "PLANS", ())
    }


def _build_parser(offered: Plans) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="foldspar", description="Feature tables, reports and model jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="plan")
    for name, plan in offered.items():
        description = inspect.getdoc(plan)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="folder with the input tables, as Parquet or as CSV files"
        )
        subparser.add_argument("output_dir", help="folder to write to")
        if "model_path" in inspect.signature(plan).parameters:
            subparser.add_argument("--model-path", help="a saved model")
        subparser.set_defaults(plan=plan)
    return parser


def _is_saved_in(df: DataFrame, directory: str) -> bool:
    spark, files = df.sparkSession, df.inputFiles()
    return bool(files) and storage.qualify_path(spark, files[0]).startswith(
        f"{storage.qualify_path(spark, directory)}/"
    )


def main(argv: Sequence[str] | None = None, offered: Plans | None = None) -> None:
    """Run the selected plan and preview its result, writing it to ``result-...`` unless the plan already saved it."""
    options = vars(_build_parser(offered or discover_plans()).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("foldspar").setLevel(logging.INFO)
    plan = options.pop("plan")
    output_dir = options["output_dir"]
    if "output_dir" not in inspect.signature(plan).parameters:
        del options["output_dir"]
    result = plan(build_session(plan.__name__), **options)
    if not _is_saved_in(result, output_dir):
        result = storage.save_table(
            result, storage.new_attempt_path(output_dir, "result")
        )
    result.show(PREVIEW_ROWS)
