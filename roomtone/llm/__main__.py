"""Run one corpus query from the command line: ``python -m roomtone.llm --help``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from roomtone.llm import queries
from roomtone.session import build_session, local_mode_config

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.document_languages,
        queries.near_duplicates,
        queries.repeated_passages,
        queries.benchmark_overlap,
        queries.leaked_secrets,
        queries.similar_embeddings,
        queries.packed_sequences,
        queries.balanced_shards,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the query and write the full result as Parquet."""
    parser = ArgumentParser(
        prog="roomtone.llm", description="Run a query over a text corpus."
    )
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args(argv)
    spark = build_session(
        args.name, local_mode_config(args.local) if args.local else {}
    )
    QUERIES[args.name](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
