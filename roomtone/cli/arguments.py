"""Helpers for declaring subcommands and their shared options."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from roomtone.operators.lexicon import Lexicon
from roomtone.operators.records import has_offset_columns, record_id
from roomtone.sources import schemas
from roomtone.sources.endpoints import Sink, Source
from roomtone.sources.store import Table

OptionAdder = Callable[[ArgumentParser], object]
Run = Callable[[SparkSession, Namespace], object]


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


# Keyword arguments to ``add_argument`` for a repeatable KEY=VALUE option.
SETTING_KWARGS = {
    "action": "append",
    "default": [],
    "type": _setting,
    "metavar": "KEY=VALUE",
}


@dataclass(frozen=True)
class Command:
    """A subcommand whose name and help text come from its function's name and docstring."""

    run: Run
    options: tuple[OptionAdder, ...]

    def add_to(self, subparsers: Any) -> None:
        """Register the subcommand on the object returned by ``add_subparsers``."""
        name = self.run.__name__.replace("_", "-")
        help_text = self.run.__doc__
        parser = subparsers.add_parser(name, help=help_text, description=help_text)
        parser.set_defaults(run=self.run)
        for add_option in self.options:
            add_option(parser)


def command(*options: OptionAdder) -> Callable[[Run], Command]:
    """Return a decorator that wraps a ``(spark, args)`` function in a `Command`."""
    return lambda func: Command(func, options)


def required_option(name: str, text: str, **kwargs: Any) -> OptionAdder:
    """Declare a required option."""
    return optional_option(name, text, required=True, **kwargs)


def optional_option(name: str, text: str, **kwargs: Any) -> OptionAdder:
    """Declare an option that may be omitted."""
    return lambda parser: parser.add_argument(f"--{name}", help=text, **kwargs)


def endpoint_options(
    name: str, text: str, default_format: str = "parquet"
) -> OptionAdder:
    """Declare the options for a source or sink: a path, or a connector and its settings."""

    def add_options(parser: ArgumentParser) -> None:
        parser.add_argument(
            f"--{name}", metavar="PATH", help=f"{text}; a connector needs no path"
        )
        parser.add_argument(
            f"--{name}-format",
            default=default_format,
            metavar="FORMAT",
            help="default: %(default)s",
        )
        parser.add_argument(
            f"--{name}-option", help="a setting of the format", **SETTING_KWARGS
        )

    return add_options


def build_source(args: Namespace, name: str) -> Source:
    """Build a source from the arguments declared by `endpoint_options`."""
    return Source(*_resolve_endpoint(args, name))


def build_sink(args: Namespace, name: str) -> Sink:
    """Build a sink from the arguments declared by `endpoint_options`."""
    return Sink(*_resolve_endpoint(args, name))


WORDS_OPTION = required_option("words", "the word list, as Parquet")
STOP_WORDS_OPTION = optional_option("stop-words", "words to leave out, as Parquet")
INDEX_OPTION = required_option(
    "index", "the scored messages: a table of these jobs, or plain Parquet"
)
START_OPTION = optional_option(
    "start", "the first moment to include, in UTC", type=datetime.fromisoformat
)
END_OPTION = optional_option(
    "end", "the first moment to leave out, in UTC", type=datetime.fromisoformat
)


def index_of(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the messages given by `INDEX_OPTION`.

    For a table with offset columns, ``entry_id`` is derived from the record's topic position.
    """
    table = Table(spark, args.index)
    if not table.exists():
        return Source(args.index).read(spark, schemas.INDEXED_MESSAGES)
    messages = table.read()
    return (
        messages.withColumn("entry_id", record_id())
        if has_offset_columns(messages)
        else messages
    )


def load_lexicon(spark: SparkSession, args: Namespace) -> Lexicon:
    """Load the lexicon given by `WORDS_OPTION`."""
    return Lexicon(Source(args.words).read(spark, schemas.MOOD_WORDS))


def load_stop_words(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Load the stop words given by `STOP_WORDS_OPTION`, or return None if it is unset."""
    return (
        Source(args.stop_words).read(spark, schemas.STOP_WORDS)
        if args.stop_words
        else None
    )


def _resolve_endpoint(
    args: Namespace, name: str
) -> tuple[str | None, str, dict[str, str]]:
    path, data_format, options = (
        getattr(args, name + suffix) for suffix in ("", "_format", "_option")
    )
    if path is None and not options and data_format != "console":
        raise SystemExit(
            f"give --{name}, or a connector by --{name}-format and --{name}-option"
        )
    return path, data_format, dict(options)
