"""The command line: build a store, maintain it, follow arriving data, or run a ready-made query."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from timbreline import schemas
from timbreline.plans import corpus, harvest, publish, tables
from timbreline.plans.build import BuildInputs, TrendBuild, build_unsampled_trends
from timbreline.queries.directory import all_queries
from timbreline.session import start_session
from timbreline.settings import TEXT_SETTINGS, Settings, YearRange
from timbreline.sources import files
from timbreline.sources.jdbc import DatabaseTable
from timbreline.sources.lists import country_list, term_list
from timbreline.sources.snapshot import Snapshot
from timbreline.sources.store import Store
from timbreline.streaming import harvest as arriving_answers
from timbreline.streaming import listings, monitoring
from timbreline.streaming.runner import StreamJob, read_parquet_stream

Arguments = argparse.Namespace

LISTING_STREAMS = ("country-ranking", "yearly-counts", "stratum-sample")
LOG_STREAMS = ("staging", "progress", "request-health", "sessions", "retries")


def _parse_setting(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if name not in TEXT_SETTINGS:
        raise argparse.ArgumentTypeError(
            f"expected NAME=VALUE with one of {', '.join(TEXT_SETTINGS)}"
        )
    return name, value


def _load_settings(arguments: Arguments) -> Settings:
    base = Settings(
        country_count=arguments.country_count,
        years=YearRange(arguments.first_year, arguments.last_year),
    )
    return base.with_text({**os.environ, **dict(arguments.set)})


def _read_or_default(
    data: Snapshot, table: schemas.Table, default: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    return (
        data.read(table)
        if files.exists(data.spark, data.path(table))
        else default(data.spark)
    )


def _open_store(spark: SparkSession, arguments: Arguments) -> Store:
    store = Store(spark, arguments.store)
    store.create_tables()
    return store


def _run_build(spark: SparkSession, arguments: Arguments) -> None:
    data = Snapshot(spark, arguments.input)
    terms = _read_or_default(data, schemas.TERMS, term_list)
    inputs = BuildInputs(
        data.catalog,
        data.corpus,
        terms,
        _read_or_default(data, schemas.CANDIDATES, country_list),
    )
    store = _open_store(spark, arguments)
    if arguments.unsampled:
        print(
            build_unsampled_trends(
                store,
                inputs.catalog,
                inputs.corpus,
                inputs.candidates,
                arguments.settings,
            )
        )
    else:
        print(
            TrendBuild(
                store,
                inputs,
                arguments.settings,
                arguments.run_id,
                retry_delay=arguments.retry_delay,
            ).run()
        )


def _run_harvest(spark: SparkSession, arguments: Arguments) -> None:
    recordings = Snapshot(spark, arguments.input).corpus
    countries = country_list(spark, arguments.countries)
    print(
        harvest.harvest_countries(
            _open_store(spark, arguments), recordings, countries, arguments.settings
        )
    )


def _run_resume(spark: SparkSession, arguments: Arguments) -> None:
    recordings = Snapshot(spark, arguments.input).corpus
    harvest.resume_harvest(
        _open_store(spark, arguments), recordings, arguments.country, arguments.settings
    ).show()


def _run_merge(spark: SparkSession, arguments: Arguments) -> None:
    recordings = Snapshot(spark, arguments.input).corpus
    changes = corpus.merge_corpus_changes(
        _open_store(spark, arguments), recordings, arguments.settings.years
    )
    changes.groupBy("action").count().show()


def _run_load(spark: SparkSession, arguments: Arguments) -> None:
    store = _open_store(spark, arguments)
    if arguments.changed_only:
        publish.reload_changed_instruments(store).groupBy("action").count().show()
    else:
        print(publish.load_trends(store))


def _make_database_table(url: str, name: str, role: str) -> DatabaseTable:
    env_vars = {"user": f"{role}_USER", "password": f"{role}_PASSWORD"}
    return DatabaseTable(
        url,
        name,
        {key: os.environ[var] for key, var in env_vars.items() if var in os.environ},
    )


def _run_transfer(spark: SparkSession, arguments: Arguments) -> None:
    source = _make_database_table(*arguments.source, "SOURCE")
    target = _make_database_table(*arguments.target, "TARGET")
    print(publish.transfer_trends(spark, source, target, arguments.slice))


def _run_export(spark: SparkSession, arguments: Arguments) -> None:
    store = Store(spark, arguments.store)
    if arguments.snapshot:
        print(tables.export_tables(store, Snapshot(spark, arguments.snapshot)))
    else:
        _make_database_table(*arguments.target, "TARGET").replace_rows(
            store.trends.read()
        )


def _run_storage(spark: SparkSession, arguments: Arguments) -> None:
    store = Store(spark, arguments.store)
    tables.measure_storage_usage(store).show()
    for folder in store.unused_folders():
        print("unused", folder)


def _make_stream_job(
    name: str, stream_df: DataFrame, store: Store, settings: Settings
) -> StreamJob:
    candidates = country_list(store.spark)
    instruments = store.instruments.read()
    match name:
        case "country-ranking":
            return listings.track_country_ranking(
                stream_df, store, candidates, settings.country_count
            )
        case "yearly-counts":
            return listings.track_yearly_counts(
                stream_df, store, instruments, settings.years
            )
        case "stratum-sample":
            sample_size = settings.largest_quota
            return listings.track_stratum_sample(
                stream_df, store, candidates, instruments, settings.years, sample_size
            )
        case "staging":
            return arriving_answers.stage_arriving_hits(
                stream_df, store, settings.years
            )
        case "progress":
            return arriving_answers.track_harvest_progress(stream_df, store)
        case "request-health":
            return monitoring.track_request_health(stream_df, store)
        case "sessions":
            return monitoring.track_sessions(stream_df, store)
        case _:
            return monitoring.track_retries(stream_df, store)


def _run_stream(spark: SparkSession, arguments: Arguments) -> None:
    table = schemas.CORPUS if arguments.job in LISTING_STREAMS else schemas.SEARCH_LOG
    stream_df = read_parquet_stream(spark, table, arguments.inbox)
    job = _make_stream_job(
        arguments.job, stream_df, _open_store(spark, arguments), arguments.settings
    )
    if arguments.state_partitions:
        job = replace(job, state_partitions=arguments.state_partitions)
    if arguments.every:
        job.start(processingTime=arguments.every).awaitTermination()
    else:
        job.catch_up()


def _run_query(spark: SparkSession, arguments: Arguments) -> None:
    _write_or_show(
        all_queries()[arguments.name](spark, arguments.input), arguments.output
    )


def _run_sql(spark: SparkSession, arguments: Arguments) -> None:
    Store(spark, arguments.store).create_views()
    _write_or_show(spark.sql(arguments.statement), arguments.output)


def _write_or_show(result: DataFrame, folder: str | None) -> None:
    if folder:
        result.write.parquet(folder)
    else:
        result.show(truncate=40)


def _make_database_option(role: str) -> dict:
    help_text = (
        f"JDBC URL and table; the login is read from {role}_USER and {role}_PASSWORD"
    )
    return {"nargs": 2, "metavar": ("URL", "TABLE"), "help": help_text}


def _build_parser() -> argparse.ArgumentParser:
    snapshot, store, output, settings, destination = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    destination_group = destination.add_mutually_exclusive_group(required=True)
    destination_group.add_argument(
        "--snapshot", help="folder to which the four tables are added"
    )
    destination_group.add_argument("--target", **_make_database_option("TARGET"))
    snapshot.add_argument(
        "--input", required=True, help="folder of <table>.parquet inputs"
    )
    store.add_argument(
        "--store", required=True, help="root folder of the stored tables"
    )
    output.add_argument(
        "--output",
        help="new folder for the result; without it, the first rows are shown",
    )
    defaults = Settings()
    settings.add_argument(
        "--set", action="append", default=[], type=_parse_setting, metavar="NAME=VALUE"
    )
    settings.add_argument("--country-count", type=int, default=defaults.country_count)
    settings.add_argument("--first-year", type=int, default=defaults.years.first)
    settings.add_argument("--last-year", type=int, default=defaults.years.last)

    parser = argparse.ArgumentParser(prog="timbreline", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit provides one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Callable | None,
        help_text: str,
        *parents: argparse.ArgumentParser,
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=list(parents)
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_arg = add_command(
        "build", _run_build, "build the trend table", snapshot, store, settings
    )
    add_arg(
        "--run-id",
        help="name of this build; give it again to finish an interrupted one",
    )
    add_arg(
        "--retry-delay",
        type=float,
        default=300,
        help="seconds before a failed task is tried again",
    )
    add_arg(
        "--unsampled",
        action="store_true",
        help="take every instrument, candidate and recording",
    )
    add_arg = add_command(
        "harvest",
        _run_harvest,
        "sample more countries into staging",
        snapshot,
        store,
        settings,
    )
    add_arg("countries", nargs="+")
    add_arg = add_command(
        "resume",
        _run_resume,
        "continue an unsampled harvest from its offsets",
        snapshot,
        store,
        settings,
    )
    add_arg("country")
    add_command(
        "merge",
        _run_merge,
        "update staging from a newer corpus",
        snapshot,
        store,
        settings,
    )
    add_arg = add_command(
        "load", _run_load, "publish staging as the trend table", store
    )
    add_arg(
        "--changed-only",
        action="store_true",
        help="rewrite only the instruments that differ",
    )
    add_arg = add_command(
        "transfer",
        _run_transfer,
        "copy staging from one SQL database to the trend table of another",
    )
    add_arg("--source", required=True, **_make_database_option("SOURCE"))
    add_arg("--target", required=True, **_make_database_option("TARGET"))
    add_arg(
        "--slice",
        action="append",
        default=[],
        help="SQL predicate of one slice to read; by default, years",
    )
    add_command(
        "export",
        _run_export,
        "copy the stored tables to a snapshot, or the trends to a database",
        store,
        destination,
    )
    add_arg = add_command(
        "stream",
        _run_stream,
        "keep a table current from arriving files",
        store,
        settings,
    )
    add_arg("job", choices=LISTING_STREAMS + LOG_STREAMS)
    add_arg("--inbox", required=True, help="folder in which Parquet files arrive")
    add_arg(
        "--every", help="keep running with this trigger interval, such as '1 minute'"
    )
    add_arg(
        "--state-partitions",
        type=int,
        help="tasks that share the state; only the first start can set this",
    )
    add_command(
        "storage",
        _run_storage,
        "show what the stored tables occupy, and which folders are no longer needed",
        store,
    )
    add_arg = add_command(
        "query", _run_query, "run a ready-made query on a snapshot", snapshot, output
    )
    add_arg("name", choices=all_queries(), metavar="NAME")
    add_arg = add_command(
        "sql", _run_sql, "run Spark SQL on the stored tables", store, output
    )
    add_arg("statement")
    add_command("queries", None, "list the ready-made queries")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Settings are validated before Spark is started or anything is written."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "queries":
        for name, query in all_queries().items():
            print(f"{name:30} {query.__doc__}")
        return
    if "set" in arguments:
        try:
            arguments.settings = _load_settings(arguments)
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("timbreline").setLevel(logging.INFO)
    arguments.run(spark or start_session(arguments.master), arguments)
