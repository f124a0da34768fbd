"""The command line: list and run jobs, import files, and ask single questions."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lodgelens.functions.reviews import DEFAULT_RESULTS
from lodgelens.jobs import JOBS, run_job
from lodgelens.operators.catalogue import MIN_COMMENTS
from lodgelens.operators.search import DEFAULT_METHOD, SEARCH_METHODS
from lodgelens.plans.site import SiteRefresh
from lodgelens.schemas import RAW_TABLE_SCHEMAS
from lodgelens.serving import Insight, Site
from lodgelens.session import build_session
from lodgelens.sources.raw_import import (
    EXPORT_FORMATS,
    WORD_LIST_TABLES,
    import_exports,
    import_words,
)
from lodgelens.sources.store import StoredTable
from lodgelens.sources.tables import validate_schemas, get_table_path
from lodgelens.workspace import path_exists

MAX_DISPLAY_ROWS = 1000
QUERY_OPTIONS = ("method", "min_comments", "results")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, by default that of the process."""
    arguments = _build_parser().parse_args(argv)
    arguments.handler(arguments)


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    """A session that works beside its results, unless the cluster names a folder for that."""
    spark = build_session(arguments.master)
    if not spark.sparkContext.getCheckpointDir():
        results = vars(arguments).get("output", arguments.data)
        spark.sparkContext.setCheckpointDir(f"{results}/_work")
    return spark


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    data_dir = arguments.data
    present = [
        name
        for name in RAW_TABLE_SCHEMAS
        if path_exists(spark, get_table_path(data_dir, name))
    ]
    validate_schemas(spark, data_dir, present)
    table = StoredTable(spark, f"{arguments.output}/{arguments.job}")
    before = table.revision()
    result = run_job(spark, arguments.job, data_dir, arguments.output)
    if table.revision() == before:
        result = table.replace(result)
    print(f"{result.count()} rows in {table.path}")


def _refresh(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    refresh = SiteRefresh(spark, arguments.data, arguments.output, arguments.edition)
    refresh.build()
    refresh.summary().show(truncate=False)


def _import(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    if arguments.table in WORD_LIST_TABLES:
        import_words(spark, arguments.source, arguments.data, arguments.table)
        return
    refused = import_exports(
        spark, arguments.source, arguments.data, arguments.table, arguments.header
    )
    if count := refused.count():
        print(f"Files refused: {count}")
        refused.show(MAX_DISPLAY_ROWS, truncate=False)


def _ask(arguments: argparse.Namespace) -> None:
    site = Site(_create_session(arguments), arguments.data, arguments.output)
    options = {
        name: value for name, value in vars(arguments).items() if name in QUERY_OPTIONS
    }
    answer = arguments.question(site, arguments.subject, **options)
    for rows in answer if isinstance(answer, Insight) else [answer]:
        rows.show(
            MAX_DISPLAY_ROWS,
            truncate=False,
            vertical="hotel_description" in rows.columns,
        )


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    reading = argparse.ArgumentParser(add_help=False)
    reading.add_argument("--data", required=True, help="folder of the raw tables")
    reading.add_argument("--master", help="Spark master, unless spark-submit sets it")
    storing = argparse.ArgumentParser(add_help=False, parents=[reading])
    storing.add_argument("--output", required=True, help="folder of the stored tables")
    ranking = argparse.ArgumentParser(add_help=False, parents=[storing])
    ranking.add_argument("--results", type=_positive, default=DEFAULT_RESULTS)

    parser = argparse.ArgumentParser(prog="lodgelens")
    commands = parser.add_subparsers(required=True)

    def command(
        name: str, purpose: str, *parents, **defaults
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(name, help=purpose, parents=parents)
        added.set_defaults(**defaults)
        return added

    command("jobs", "list the jobs", handler=_list_jobs)
    run = command("run", "run a job and store its result", storing, handler=_run)
    run.add_argument("job", choices=JOBS, metavar="job")
    refresh = command(
        "refresh", "build or resume the site's tables", storing, handler=_refresh
    )
    refresh.add_argument(
        "--edition", help="names this rebuild; by default the input files do"
    )
    load = command(
        "import", "make a raw table from CSV or word files", reading, handler=_import
    )
    load.add_argument("table", choices=[*EXPORT_FORMATS, *WORD_LIST_TABLES])
    load.add_argument("source", help="a file or a folder of files")
    load.add_argument(
        "--header", help="the first line of the CSV files, if not the usual one"
    )

    search = command(
        "search", "search the listings", ranking, handler=_ask, question=Site.search
    )
    search.add_argument("subject", metavar="text")
    search.add_argument("--method", choices=SEARCH_METHODS, default=DEFAULT_METHOD)
    search.add_argument("--min-comments", type=int, default=MIN_COMMENTS)
    for question, purpose, subject, options in (
        (Site.card, "show a hotel's detail view", "hotel_id", storing),
        (
            Site.recommended_card,
            "show a recommended hotel's detail view",
            "hotel_id",
            storing,
        ),
        (Site.similar, "show a hotel's similar listings", "hotel_id", storing),
        (Site.insight, "report on a hotel", "hotel_name", storing),
        (Site.recommend, "recommend hotels to a guest", "guest_key", ranking),
    ):
        asking = command(
            question.__name__, purpose, options, handler=_ask, question=question
        )
        asking.add_argument("subject", metavar=subject)
    for question, purpose in (
        (Site.hotel_names, "list hotel names"),
        (Site.guests, "list guests"),
    ):
        listing = command(
            question.__name__, purpose, storing, handler=_ask, question=question
        )
        listing.add_argument("subject", metavar="prefix", nargs="?", default="")
    return parser
