"""Apply one operator to a corpus folder, and print its first rows or save all of them."""

import argparse
import inspect
from collections.abc import Sequence

from tickloom.llm import queries
from tickloom.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in ``argv``, which defaults to the command-line arguments."""
    epilog = "\n".join(
        [
            "queries:",
            *(f"  {name}: {inspect.getdoc(query)}" for name, query in QUERIES.items()),
        ]
    )
    parser = argparse.ArgumentParser(
        prog="tickloom.llm",
        description=__doc__,
        epilog=epilog,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    parser.add_argument("corpus", help="a folder that holds each table as NAME.parquet")
    parser.add_argument(
        "--output", metavar="PATH", help="a new Parquet folder for the result"
    )
    args = parser.parse_args(argv)

    result = QUERIES[args.name](build_session(f"tickloom {args.name}"), args.corpus)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=80)


if __name__ == "__main__":
    main()
