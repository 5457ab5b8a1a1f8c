"""Command-line interface: ``python -m oncoweave <job> <data_dir> [options]``.

Each job's options are generated from its function signature.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import types
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any, get_args, get_origin, get_type_hints

from oncoweave.errors import DataQualityError
from oncoweave.formats import DELIMITED_FORMATS
from oncoweave.functions.status import Vocabulary
from oncoweave.jobs import Job, find_jobs
from oncoweave.operators.filters import Filter
from oncoweave.plans.summary.settings import SummarySettings
from oncoweave.session import build_session
from oncoweave.sinks.delimited import write_delimited
from oncoweave.streaming.runner import TriggerConfig


def _parse_json_arg(text: str) -> Any:
    """Parse an inline JSON object, or load one from a local file path."""
    return json.loads(
        text if text.lstrip().startswith("{") else Path(text).read_text("utf-8")
    )


def _parse_filter_arg(text: str) -> Filter:
    column, operator, value = text.split(" ", 2)
    return Filter(column, operator, value.split(",") if operator == "in" else value)


_SAVE_FORMATS = ("parquet", *DELIMITED_FORMATS)
# Maps each parameter type to its parser and the metavar shown in the help text.
_ARG_PARSERS: dict[type, tuple[Callable[[str], Any], str]] = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "X"),
    Filter: (_parse_filter_arg, "'COLUMN OPERATOR VALUE'"),
    SummarySettings: (
        lambda text: SummarySettings.from_dict(_parse_json_arg(text)),
        "JSON",
    ),
    Vocabulary: (lambda text: Vocabulary(**_parse_json_arg(text)), "JSON"),
    TriggerConfig: (lambda text: TriggerConfig(**_parse_json_arg(text)), "JSON"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="oncoweave", description="Run a job on a tumor study."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in find_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the study's tables")
        subparser.add_argument(
            "--save", metavar="FOLDER", help="save the result in this new folder"
        )
        subparser.add_argument("--save-as", choices=_SAVE_FORMATS, default="parquet")
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then save its result or show the first rows."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job, path, file_format = (options.pop(name) for name in ("job", "save", "save_as"))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = job(build_session(), **options)
    except ValueError as exc:
        parser.error(str(exc))
    except DataQualityError as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")
    if not path:
        result.show()
    elif file_format == "parquet":
        result.write.parquet(path)
    else:
        write_delimited(result, path, file_format)


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        param_type = hints[name]
        if isinstance(param_type, types.UnionType):
            param_type = get_args(param_type)[0]
        kwargs: dict[str, Any] = {"default": argparse.SUPPRESS}
        if parameter.default not in (None, ()):
            kwargs["help"] = f"default: {parameter.default}"
        if get_origin(param_type) is Sequence:
            param_type, kwargs["nargs"] = get_args(param_type)[0], "*"
        flag = "--" + name.replace("_", "-")
        if param_type is bool:
            subparser.add_argument(
                flag, action=argparse.BooleanOptionalAction, **kwargs
            )
        elif param_type in _ARG_PARSERS:
            parse, metavar = _ARG_PARSERS[param_type]
            subparser.add_argument(
                flag, type=_with_argparse_errors(parse), metavar=metavar, **kwargs
            )


def _with_argparse_errors(parse: Callable[[str], Any]) -> Callable[[str], Any]:
    """Wrap ``parse`` so that argparse reports the underlying error for an invalid value."""

    def wrapper(text: str) -> Any:
        try:
            return parse(text)
        except (OSError, TypeError, ValueError) as exc:
            raise argparse.ArgumentTypeError(f"{text!r}: {exc}") from exc

    return wrapper
