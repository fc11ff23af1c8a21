"""Run one job: `python -m perkwise persona_perks /data/tables --output-dir /data/perks`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, datetime

from perkwise import Warehouse, build_session
from perkwise.clustering.precision import DEFAULT_PRECISION, PrecisionConfig
from perkwise.jobs import discover_jobs
from perkwise.sources.sinks import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line, then write or show its result."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    spark = build_session()
    source = Warehouse(spark, *map(options.pop, ("source", "cutoff", "min_sessions")))
    if "precision" in inspect.signature(job).parameters:
        options["precision"] = PrecisionConfig(
            *map(options.pop, asdict(DEFAULT_PRECISION))
        )
    result_df = job(spark, source, **options)
    if result_path:
        write_table(result_df, result_path)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one flag per optional job parameter."""
    parser = argparse.ArgumentParser(prog="perkwise", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs().items():
        job_doc = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source", help="the folder of input tables or CSV files")
        subparser.add_argument("--result", help="store the result here as Parquet")
        subparser.add_argument(
            "--cutoff", type=datetime.fromisoformat, default=Warehouse.cutoff
        )
        subparser.add_argument(
            "--min-sessions", type=int, default=Warehouse.min_sessions
        )
        defaults = {
            x.name: x.default
            for x in list(inspect.signature(job).parameters.values())[2:]
        }
        if "precision" in defaults:
            defaults |= asdict(defaults.pop("precision"))
        for option, default in defaults.items():
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(
                flag, default=default, **_infer_argument_options(default)
            )
    return parser


def _infer_argument_options(default: object) -> dict:
    """Infer the `add_argument` keyword arguments from an option's default value."""
    match default:
        case tuple():
            return {"nargs": "+", "type": type(default[0])}
        case date():
            return {"type": date.fromisoformat}
        case None:
            return {}
    return {"type": type(default)}


if __name__ == "__main__":
    main()
