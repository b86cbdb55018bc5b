"""Command-line interface: `python -m tagmill load | tables | sql | query`."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tagmill.plans.catalog.load import load_catalog
from tagmill.plans.inventory import build_inventory
from tagmill.plans.mapped import FeedMapping, load_mapped
from tagmill.plans.meter.load import load_meters
from tagmill.plans.portfolio.load import load_portfolios
from tagmill.queries import adhoc, catalog, intake, meter, portfolio
from tagmill.session import build_session
from tagmill.sinks.tables import Run, attach_tables
from tagmill.sources.folder import read_folder

_LOADERS = {
    "catalog": load_catalog,
    "portfolio": load_portfolios,
    "meter": load_meters,
    "mapped": load_mapped,
}


def _discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in (adhoc, catalog, intake, meter, portfolio)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _open_database(
    spark: SparkSession, location: str | None, database: str = ""
) -> list[Run]:
    """Register the tables at `location` (default: the warehouse) and set the current database."""
    database = database or ("stored" if location else spark.catalog.currentDatabase())
    runs = attach_tables(spark, database, location)
    spark.catalog.setCurrentDatabase(database)
    return runs


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    database = options.base.rpartition(".")[0]
    if options.location or database and not spark.catalog.databaseExists(database):
        _open_database(spark, options.location, database)
    source = options.source
    if options.pattern:
        source = read_folder(spark, source, options.pattern)
    kwargs = {
        name: True
        for name in ("resume", "with_subtrees")
        if getattr(options, name, False)
    }
    if "mapping" in options:
        kwargs["mapping"] = FeedMapping.from_dict(
            json.loads(options.mapping.read_text())
        )
    result = options.load(spark, source, options.base, options.run_time, **kwargs)
    result.preview().show(truncate=False)
    print(f"loaded {result.run.name}; {result.rejected().count()} files set aside")


def _tables(spark: SparkSession, options: argparse.Namespace) -> None:
    inventory = build_inventory(spark, _open_database(spark, options.location))
    for table in inventory.orderBy("base_name", "run_time", "layer").toLocalIterator():
        print(
            f"{table.table_name}\t{table.row_count}\t{'latest' if table.is_latest else ''}"
        )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    _open_database(spark, options.location)
    spark.sql(options.text).show(truncate=False)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    result = _discover_queries()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tagmill", description="Turns XML into tables on Spark."
    )
    commands = parser.add_subparsers(required=True)

    location_parser = argparse.ArgumentParser(add_help=False)
    location_parser.add_argument(
        "--location", help="folder of the tables; default: Spark's warehouse"
    )

    load_parser = commands.add_parser(
        "load", help="load a feed into run-stamped tables"
    )
    feed_subparsers = load_parser.add_subparsers(required=True)
    for feed, loader in _LOADERS.items():
        feed_parser = feed_subparsers.add_parser(feed, parents=[location_parser])
        feed_parser.add_argument(
            "source", help="an XML file, a folder, or a .parquet delivery table"
        )
        feed_parser.add_argument(
            "base", help="base name of the tables, as table or database.table"
        )
        feed_parser.add_argument(
            "--pattern", help="load only the files that match, as in */*.xml"
        )
        feed_parser.add_argument(
            "--run-time", type=datetime.fromisoformat, help="default: now"
        )
        if feed in ("meter", "mapped"):
            feed_parser.add_argument(
                "--resume", action="store_true", help="continue a stopped run"
            )
        if feed == "meter":
            feed_parser.add_argument(
                "--with-subtrees", action="store_true", help="stage the sets' trees"
            )
        if feed == "mapped":
            feed_parser.add_argument(
                "--mapping", type=Path, required=True, help="a JSON file"
            )
        feed_parser.set_defaults(run=_load, load=loader)

    tables_parser = commands.add_parser(
        "tables", parents=[location_parser], help="list the stored tables"
    )
    tables_parser.set_defaults(run=_tables)

    sql_parser = commands.add_parser(
        "sql", parents=[location_parser], help="query the stored tables by name"
    )
    sql_parser.add_argument("text")
    sql_parser.set_defaults(run=_sql)

    query_parser = commands.add_parser(
        "query", help="run a ready-made query over a data folder"
    )
    query_parser.add_argument(
        "name", choices=sorted(_discover_queries()), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )
    query_parser.set_defaults(run=_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if getattr(options, "resume", False) and not options.run_time:
        parser.error("--resume needs the --run-time of the stopped run")
    options.run(build_session(), options)


if __name__ == "__main__":
    main()
