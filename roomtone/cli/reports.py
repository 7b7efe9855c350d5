"""Subcommands for reports, message search and predefined queries."""

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from roomtone.cli.arguments import (
    END_OPTION,
    INDEX_OPTION,
    START_OPTION,
    OptionAdder,
    command,
    index_of,
    optional_option,
    required_option,
)
from roomtone.functions.bands import SCORE
from roomtone.operators.filters import between
from roomtone.plans.catalog import all_queries
from roomtone.reports import activity, charts, conversations, keywords, mood, network
from roomtone.reports.search import best_matches

# Reports whose only required input is the scored messages.
REPORTS = {
    report.__name__: report
    for report in (
        mood.mood_summary,
        mood.room_verdicts,
        mood.mood_by_weekday_hour,
        mood.daily_mood_trend,
        mood.most_toxic_chatters,
        mood.toxicity_concentration,
        mood.score_quantiles,
        charts.heatmap_by_hour,
        charts.heatmap_by_channel,
        charts.score_counts,
        charts.score_histogram,
        activity.top_chatters,
        activity.top_messages,
        activity.chatter_activity,
        activity.chatter_growth,
        activity.community_growth,
        activity.timeline,
        keywords.vocabulary,
        keywords.top_keywords,
        keywords.trending_keywords,
        conversations.toxic_episodes,
        conversations.chatter_sessions,
        conversations.message_floods,
        conversations.mood_transitions,
        conversations.newcomer_return,
        network.address_pairs,
        network.hostile_groups,
        network.chatter_influence,
    )
}

OUTPUT = optional_option(
    "output", "a new folder for the whole result; default: show the first rows"
)


def _function_choice_argument(functions: Mapping[str, Callable]) -> OptionAdder:
    """Declare the positional ``name`` argument and list each function's summary in the help."""

    def add_argument(parser: ArgumentParser) -> None:
        parser.add_argument("name", choices=functions, metavar="NAME")
        parser.formatter_class = RawDescriptionHelpFormatter
        summaries = [
            f"  {name}\n      {inspect.getdoc(function).splitlines()[0]}"
            for name, function in functions.items()
        ]
        parser.epilog = "\n".join(["names:", *summaries])

    return add_argument


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=80)


@command(
    _function_choice_argument(REPORTS), INDEX_OPTION, START_OPTION, END_OPTION, OUTPUT
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report on a store or an index, optionally for a time range."""
    _write_or_show(
        REPORTS[args.name](between(index_of(spark, args), args.start, args.end)), args
    )


@command(
    lambda parser: parser.add_argument("terms", nargs="+", metavar="WORD"),
    INDEX_OPTION,
    START_OPTION,
    END_OPTION,
    OUTPUT,
)
def search(spark: SparkSession, args: Namespace) -> None:
    """Find the 100 messages that best match the search terms."""
    matches_df = best_matches(
        between(index_of(spark, args), args.start, args.end), args.terms
    )
    _write_or_show(
        matches_df.select("rank", "ts", "channel", "username", "message", SCORE), args
    )


@command(
    _function_choice_argument(all_queries()),
    required_option("data", "the folder of the input tables"),
    OUTPUT,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query."""
    _write_or_show(all_queries()[args.name](spark, args.data), args)
