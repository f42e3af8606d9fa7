"""Command-line interface. See ``python -m marketloom --help``."""

import argparse
import logging
import posixpath
import re
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketloom import plans
from marketloom.functions.dates import Period, today
from marketloom.functions.symbols import clean_symbol
from marketloom.jobs.fundamentals import label_industries, refresh_fundamentals
from marketloom.jobs.price_folder import refresh_price_folder
from marketloom.jobs.prices import (
    find_due_tickers,
    load_price_table,
    get_price_table_status,
    refresh_prices,
)
from marketloom.jobs.profiles import find_missing_profiles, refresh_profiles
from marketloom.jobs.saved_screens import TOP_GAINERS_SQL, query_saved_screen
from marketloom.operators.companies import resolve_cik
from marketloom.operators.lookups import recent_prices, get_ticker_tail
from marketloom.operators.price_responses import HISTORY_START
from marketloom.operators.raw_bars import load_report
from marketloom.operators.screens import (
    PriceMove,
    VolumeChange,
    price_change_screen,
    volume_surge_screen,
)
from marketloom.operators.summaries import price_summary
from marketloom.session import get_session
from marketloom.sources import storage
from marketloom.sources.catalog import (
    CIK_MAP,
    COMPANY_FACTS,
    LISTINGS,
    PRICE_RESPONSES,
    PROFILE_RESPONSES,
    RAW_BARS,
    STORED_TABLES,
)
from marketloom.sources.company_facts import read_company_facts
from marketloom.sources.exports import CSV_OPTIONS, export_if_requested
from marketloom.sources.listings import read_listings
from marketloom.sources.price_files import list_price_files, scan_raw_prices
from marketloom.sources.views import run_sql
from marketloom.sources.warehouse import Warehouse
from marketloom.streaming import monitors
from marketloom.streaming.companies import stream_company_facts, stream_profiles
from marketloom.streaming.prices import incremental_price_load, stream_price_responses

Options = argparse.Namespace

# Maps each stream name to its source table and streaming job.
STREAMS = {
    "price-files": (RAW_BARS, incremental_price_load),
    "price-responses": (PRICE_RESPONSES, stream_price_responses),
    "profiles": (PROFILE_RESPONSES, stream_profiles),
    "company-facts": (COMPANY_FACTS, stream_company_facts),
    "fetch-outcomes": (PRICE_RESPONSES, monitors.stream_fetch_outcomes),
    "latest-bars": (RAW_BARS, monitors.stream_latest_bars),
    "moving-average": (RAW_BARS, monitors.stream_moving_average),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exceptions propagate, so the process exits with a non-zero status on failure."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("marketloom").setLevel(logging.INFO)
    spark = get_session(options.master)
    with storage.scratch_folder(spark) as scratch_dir:
        options.scratch = scratch_dir
        options.run(spark, options)


def _open_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    seed = Warehouse(spark, options.seed) if options.seed else None
    return Warehouse(spark, options.warehouse, seed, options.buckets)


def _read_listings(spark: SparkSession, options: Options) -> DataFrame:
    if options.lists:
        return read_listings(
            spark, {posixpath.normpath(path): path for path in options.lists}
        )
    return Warehouse(spark, options.input).read(LISTINGS)


def _read_landed_prices(
    spark: SparkSession, options: Options
) -> tuple[DataFrame, DataFrame]:
    """Return the raw bars and their per-file load report."""
    if options.price_files:
        scan = scan_raw_prices(spark, options.price_files, options.scratch)
        return scan.raw_bars, scan.load_report()
    raw_bars = Warehouse(spark, options.input).read(RAW_BARS, missing_ok=True)
    return raw_bars, load_report(raw_bars)


def _read_file_times(spark: SparkSession, options: Options) -> DataFrame:
    if options.price_files:
        return list_price_files(spark, options.price_files, options.scratch)
    return Warehouse(spark, options.input).read(RAW_BARS, missing_ok=True)


def _parse_parameter(text: str) -> int | float | date | str:
    """Parse a SQL parameter, inferring its type. Single-quoted values are always strings."""
    if re.fullmatch(r"-?(0|[1-9]\d{0,17})", text):
        return int(text)
    if re.fullmatch(r"-?\d*\.\d+([eE][+-]?\d+)?", text):
        return float(text)
    if re.fullmatch(r"\d{4}-\d\d-\d\d", text):
        return date.fromisoformat(text)
    return text[1:-1] if re.fullmatch("'.*'", text) else text


def _parse_parameters(options: Options) -> dict[str, int | float | date | str]:
    return {name: _parse_parameter(text) for name, text in options.param}


def _show(rows: DataFrame, options: Options) -> None:
    export_if_requested(rows, options.export).show(options.rows, truncate=False)


def _create_tables(spark: SparkSession, options: Options) -> None:
    """Create missing tables and print the schema of every table."""
    for table, columns in _open_warehouse(spark, options).create_tables().items():
        print(f"{table}: {', '.join(' '.join(column) for column in columns)}")


def _compact(spark: SparkSession, options: Options) -> None:
    """Compact the small data folders created by appends."""
    for spec in STORED_TABLES:
        _open_warehouse(spark, options).table(spec).compact()


def _list_superseded(spark: SparkSession, options: Options) -> None:
    """List folders superseded by later writes. Nothing is deleted."""
    for folder in _open_warehouse(spark, options).superseded_folders():
        print(folder)


def _list_pending_tickers(spark: SparkSession, options: Options) -> None:
    """List the tickers whose prices or profiles should be fetched."""
    listings = _read_listings(spark, options)
    warehouse = _open_warehouse(spark, options)
    if options.kind == "prices":
        _show(
            find_due_tickers(
                listings, _read_file_times(spark, options), warehouse, options.run_day
            ),
            options,
        )
    else:
        _show(find_missing_profiles(listings, warehouse), options)


def _refresh_prices(spark: SparkSession, options: Options) -> None:
    """Run the daily refresh: land price histories for due tickers, load all files and summarise."""
    raw_bars, file_report = _read_landed_prices(spark, options)
    refresh_prices(
        _read_listings(spark, options),
        Warehouse(spark, options.input).read(
            PRICE_RESPONSES, missing_ok=options.load_only
        ),
        raw_bars,
        _open_warehouse(spark, options),
        options.run_day,
        options.start_date,
        fetch=not options.load_only,
        load=not options.fetch_only,
        files=file_report,
    )


def _refresh_price_folder(spark: SparkSession, options: Options) -> None:
    """Run the daily refresh of a per-ticker price folder: write files for due tickers, then load all files."""
    inputs = _read_listings(spark, options), Warehouse(spark, options.input).read(
        PRICE_RESPONSES
    )
    warehouse = _open_warehouse(spark, options)
    _show(
        refresh_price_folder(
            *inputs, options.folder, warehouse, options.run_day, options.start_date
        ).rows,
        options,
    )


def _load_prices(spark: SparkSession, options: Options) -> None:
    """Upsert landed price files into the price table."""
    warehouse = _open_warehouse(spark, options)
    raw_bars, file_report = _read_landed_prices(spark, options)
    load_price_table(raw_bars, warehouse, file_report)
    get_price_table_status(warehouse)
    if options.show:
        get_ticker_tail(warehouse.prices(), options.show).show()


def _refresh_profiles(spark: SparkSession, options: Options) -> None:
    """Load missing profiles for listed tickers."""
    responses = Warehouse(spark, options.input).read(PROFILE_RESPONSES)
    refresh_profiles(
        _read_listings(spark, options), responses, _open_warehouse(spark, options)
    )


def _refresh_fundamentals(spark: SparkSession, options: Options) -> None:
    """Archive company-facts documents, merge them into the star schema and rebuild the mart."""
    landing = Warehouse(spark, options.input)
    documents = (
        read_company_facts(spark, options.documents)
        if options.documents
        else landing.read(COMPANY_FACTS)
    )
    refresh_fundamentals(
        documents, landing.read(CIK_MAP), _open_warehouse(spark, options)
    )


def _label_industries(spark: SparkSession, options: Options) -> None:
    """Set the company industry labels required for peer comparisons."""
    reader = spark.read.options(**CSV_OPTIONS, enforceSchema=False, mode="FAILFAST")
    label_industries(
        reader.schema("cik bigint, industry string").csv(options.labels),
        _open_warehouse(spark, options),
    )


def _run_stream(spark: SparkSession, options: Options) -> None:
    """Process input that has landed since the stream's last run."""
    landing = Warehouse(spark, options.input)
    source_spec, job = STREAMS[options.name]
    static_inputs = [landing.read(CIK_MAP)] if source_spec is COMPANY_FACTS else []
    stream = landing.stream(source_spec, options.files_per_batch)
    job(
        stream, *static_inputs, _open_warehouse(spark, options), every=options.every
    ).awaitTermination()


def _show_recent_bars(spark: SparkSession, options: Options) -> None:
    """Show a ticker's most recent bars and their summary."""
    prices = _open_warehouse(spark, options).prices()
    _show(recent_prices(prices, options.ticker, options.days), options)
    price_summary(
        get_ticker_tail(prices, options.ticker, options.days), options.days
    ).show(vertical=True)


def _run_price_screen(spark: SparkSession, options: Options) -> None:
    """Find tickers whose return between two dates falls within a given range."""
    move = PriceMove(options.start, options.end, options.adjusted)
    _show(
        price_change_screen(
            _open_warehouse(spark, options).prices(), move, tuple(options.band)
        ),
        options,
    )


def _run_volume_screen(spark: SparkSession, options: Options) -> None:
    """Find tickers whose ratio of recent to baseline average volume meets a threshold."""
    change = VolumeChange(Period(*options.recent), Period(*options.baseline))
    _show(
        volume_surge_screen(
            _open_warehouse(spark, options).prices(), change, options.ratio
        ),
        options,
    )


def _watch_volume(spark: SparkSession, options: Options) -> None:
    """Incrementally update the volume screen from files that have landed since its last run."""
    change = VolumeChange(Period(*options.recent), Period(*options.baseline))
    warehouse = _open_warehouse(spark, options)
    bars_stream = Warehouse(spark, options.input).stream(RAW_BARS)
    monitors.stream_volume_ratios(bars_stream, warehouse, change).awaitTermination()
    _show(monitors.current_volume_surges(warehouse, change, options.ratio), options)


def _lookup_cik(spark: SparkSession, options: Options) -> None:
    """Look up the CIK for each given ticker."""
    symbols = spark.createDataFrame(
        [(symbol,) for symbol in options.tickers], "symbol string"
    )
    tickers = symbols.select(clean_symbol(col("symbol")).alias("ticker"))
    _show(resolve_cik(tickers, Warehouse(spark, options.input).read(CIK_MAP)), options)


def _run_sql(spark: SparkSession, options: Options) -> None:
    """Run a Spark SQL statement against the warehouse tables and streaming output tables."""
    tables = [
        *STORED_TABLES,
        monitors.FETCH_OUTCOMES,
        monitors.LATEST_BARS,
        monitors.moving_average_table(),
    ]
    _show(
        run_sql(
            _open_warehouse(spark, options),
            options.statement,
            _parse_parameters(options),
            tables,
        ),
        options,
    )


def _query_saved_screen(spark: SparkSession, options: Options) -> None:
    """Run SQL on a screen saved as CSV, exposed as saved_screen. Defaults to the top gainers' price history."""
    warehouse = _open_warehouse(spark, options)
    _show(
        query_saved_screen(
            warehouse, options.csv, _parse_parameters(options), options.statement
        ),
        options,
    )


def _run_query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query with its default parameters."""
    _show(plans.get_queries()[options.name](spark, options.folder), options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(
        prog="marketloom", description="A stock-market data warehouse on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    iso_date = date.fromisoformat

    warehouse_args, input_args, listing_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    warehouse_args.add_argument(
        "--seed", help="folder of existing tables to start from; it is only read"
    )
    warehouse_args.add_argument(
        "--buckets",
        type=int,
        help="hash buckets of new tables; by default as the input's size needs",
    )
    input_args.add_argument(
        "--input", required=True, help="folder of the landed input tables"
    )
    listing_args.add_argument(
        "--lists",
        nargs="+",
        help="CSV and text symbol lists, in place of the listings table",
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    output_args.add_argument(
        "--export", help="folder to write the whole result to, as CSV"
    )
    price_files_help = (
        "folder of per-ticker Parquet files, in place of the raw_bars table"
    )

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        return command

    add_command("create-tables", _create_tables, warehouse_args)
    add_command("compact", _compact, warehouse_args)
    add_command("superseded", _list_superseded, warehouse_args)

    daily_args = argparse.ArgumentParser(
        add_help=False, parents=[input_args, warehouse_args, listing_args]
    )
    daily_args.add_argument("--price-files", help=price_files_help)
    daily_args.add_argument(
        "--run-day", type=iso_date, default=today(), help="by default today, in UTC"
    )
    add_command(
        "worklist", _list_pending_tickers, daily_args, output_args
    ).add_argument("kind", choices=["prices", "profiles"])

    command = add_command("refresh-prices", _refresh_prices, daily_args)
    command.add_argument(
        "--start-date",
        type=iso_date,
        default=HISTORY_START,
        help="first day of the landed histories",
    )
    stage_group = command.add_mutually_exclusive_group()
    stage_group.add_argument(
        "--fetch-only", action="store_true", help="land histories without loading them"
    )
    stage_group.add_argument(
        "--load-only", action="store_true", help="load what has landed"
    )

    command = add_command(
        "refresh-price-folder",
        _refresh_price_folder,
        input_args,
        warehouse_args,
        listing_args,
        output_args,
    )
    command.add_argument("folder", help="folder of per-ticker Parquet files")
    command.add_argument(
        "--run-day", type=iso_date, default=today(), help="by default today, in UTC"
    )
    command.add_argument(
        "--start-date",
        type=iso_date,
        default=HISTORY_START,
        help="first day of the written histories",
    )

    command = add_command("load-prices", _load_prices, warehouse_args)
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--input", help="folder of the landed input tables")
    source_group.add_argument("--price-files", help=price_files_help)
    command.add_argument(
        "--show",
        metavar="TICKER",
        help="print this ticker's newest ten rows afterwards",
    )

    add_command(
        "refresh-profiles", _refresh_profiles, input_args, warehouse_args, listing_args
    )

    command = add_command(
        "refresh-fundamentals", _refresh_fundamentals, input_args, warehouse_args
    )
    command.add_argument(
        "--documents", help="folder of JSON files, in place of the company_facts table"
    )

    command = add_command("label-industries", _label_industries, warehouse_args)
    command.add_argument("labels", help="CSV file with the header cik,industry")

    command = add_command("stream", _run_stream, input_args, warehouse_args)
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    command.add_argument(
        "--files-per-batch", type=int, help="most input files to take in one batch"
    )

    command = add_command("recent", _show_recent_bars, warehouse_args, output_args)
    command.add_argument("ticker")
    command.add_argument("--days", type=int, default=10, help="number of bars")

    command = add_command(
        "price-screen", _run_price_screen, warehouse_args, output_args
    )
    command.add_argument("start", type=iso_date)
    command.add_argument("end", type=iso_date)
    command.add_argument(
        "--band",
        type=float,
        nargs=2,
        required=True,
        metavar=("LOW", "HIGH"),
        help="as fractions",
    )
    command.add_argument(
        "--adjusted",
        action="store_true",
        help="use closes adjusted for splits and dividends",
    )

    volume_args = argparse.ArgumentParser(add_help=False)
    volume_args.add_argument(
        "--recent", type=iso_date, nargs=2, required=True, metavar=("START", "END")
    )
    volume_args.add_argument(
        "--baseline", type=iso_date, nargs=2, required=True, metavar=("START", "END")
    )
    volume_args.add_argument(
        "--ratio", type=float, required=True, help="least ratio that passes"
    )
    add_command(
        "volume-screen", _run_volume_screen, warehouse_args, volume_args, output_args
    )
    add_command(
        "watch-volume",
        _watch_volume,
        input_args,
        warehouse_args,
        volume_args,
        output_args,
    )

    add_command("cik", _lookup_cik, input_args, output_args).add_argument(
        "tickers", nargs="+"
    )

    sql_args = argparse.ArgumentParser(add_help=False)
    param_help = "binds :NAME to an integer, a decimal, a yyyy-mm-dd day or text; 'quoted' is always text"
    sql_args.add_argument(
        "--param",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help=param_help,
    )
    add_command("sql", _run_sql, warehouse_args, sql_args, output_args).add_argument(
        "statement"
    )

    command = add_command(
        "follow-up", _query_saved_screen, warehouse_args, sql_args, output_args
    )
    command.add_argument(
        "csv", help="CSV file with a header, a folder of such files, or an export"
    )
    command.add_argument(
        "--statement",
        default=TOP_GAINERS_SQL,
        help="the default takes min_change, leaders, since",
    )

    command = add_command("query", _run_query, output_args)
    command.add_argument(
        "name",
        choices=sorted(plans.get_queries()),
        metavar="name",
        help="one of %(choices)s",
    )
    command.add_argument("folder", help="folder of the tables that the query reads")
    return parser
