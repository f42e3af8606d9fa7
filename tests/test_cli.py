"""End-to-end CLI tests, from raw input to query results."""

import json

import pytest

from marketloom import Warehouse
from marketloom.cli import main
from marketloom.plans import companies, filings, loading
from marketloom.sources import storage
from marketloom.sources.catalog import ENTITIES, MART, PRICES, PROFILES
from tests.builders import company, prices, series, write_price_file
from tests.comparison import assert_matches_sql, assert_rows_equal


def test_refresh_prices_then_query(spark, odd_market, warehouse, tmp_path, capsys):
    warehouse_args = ["--warehouse", warehouse.root]
    refresh_command = [
        "refresh-prices",
        "--input",
        odd_market,
        *warehouse_args,
        "--seed",
        odd_market,
        "--run-day",
        "2025-11-18",
    ]
    main([*refresh_command, "--fetch-only"])
    assert not warehouse.has(PRICES)
    main([*refresh_command, "--load-only"])
    assert_matches_sql(warehouse.read(PRICES), loading.REFRESH_PRICES_SQL, odd_market)

    period_args = [
        "--recent",
        "2025-11-11",
        "2025-11-17",
        "--baseline",
        "2025-10-01",
        "2025-10-31",
    ]
    query_commands = [
        ["recent", "ccc", "--days", "3"],
        [
            "price-screen",
            "2025-11-04",
            "2025-11-17",
            "--band",
            "-2",
            "2",
            "--export",
            str(tmp_path / "screen"),
        ],
        ["volume-screen", *period_args, "--ratio", "1"],
        [
            "sql",
            "SELECT DISTINCT ticker FROM fact_price_daily WHERE ticker = upper(:name)",
            "--param",
            "name",
            "ccc",
        ],
    ]
    for command in query_commands:
        main([*command, *warehouse_args])
        assert "|CCC " in capsys.readouterr().out
    assert (
        next((tmp_path / "screen").rglob("*.csv"))
        .read_text()
        .startswith("ticker,start_date,start_price,")
    )


def test_load_prices_from_folder_and_show_ticker(
    spark, warehouse, tmp_path, capsys, caplog
):
    write_price_file(tmp_path / "abc.parquet")
    write_price_file(tmp_path / "narrow.parquet", volume=...)
    main(
        [
            "load-prices",
            "--price-files",
            str(tmp_path),
            "--warehouse",
            warehouse.root,
            "--show",
            "abc",
        ]
    )
    assert "ABC|2025-11-17" in capsys.readouterr().out
    assert (
        "{'loaded': 1, 'rejected': 1}" in caplog.text
        and "1 tickers, 1 rows" in caplog.text
    )


def test_seeded_tables_are_usable_without_seed(spark, odd_market, warehouse, capsys):
    main(["create-tables", "--warehouse", warehouse.root, "--seed", odd_market])
    assert (
        "dim_unit: unit_id bigint, unit_key string, detail string"
        in capsys.readouterr().out
    )
    main(
        [
            "sql",
            "SELECT DISTINCT ticker FROM mart_quarterly",
            "--warehouse",
            warehouse.root,
        ]
    )
    assert "|ZQVX " in capsys.readouterr().out
    main(["compact", "--warehouse", warehouse.root])
    main(["superseded", "--warehouse", warehouse.root])
    assert capsys.readouterr().out == ""


def test_job_cleans_up_shared_folder(spark, odd_market, warehouse, tmp_path):
    write_price_file(tmp_path / "abc.parquet")
    names_before = set(storage.list_names(spark, storage.get_shared_folder(spark)))
    main(
        [
            "refresh-prices",
            "--input",
            odd_market,
            "--price-files",
            str(tmp_path),
            "--warehouse",
            warehouse.root,
        ]
    )
    assert (
        set(storage.list_names(spark, storage.get_shared_folder(spark))) == names_before
    )


def test_missing_input_creates_an_empty_table(spark, warehouse, tmp_path):
    main(
        [
            "load-prices",
            "--input",
            str(tmp_path / "gone"),
            "--warehouse",
            warehouse.root,
        ]
    )
    assert_rows_equal(Warehouse(spark, warehouse.root).read(PRICES), [])


@pytest.mark.parametrize(
    ("command", "table", "statement"),
    [
        (["refresh-profiles"], PROFILES, companies.REFRESH_PROFILES_SQL),
        (["stream", "profiles"], PROFILES, companies.WRITE_PROFILES_SQL),
        (["refresh-fundamentals"], MART, filings.REFRESH_FUNDAMENTALS_SQL),
    ],
    ids=["profiles", "stream", "fundamentals"],
)
def test_job_output_matches_reference_sql(
    spark, odd_market, warehouse, command, table, statement
):
    main(
        [
            *command,
            "--input",
            odd_market,
            "--warehouse",
            warehouse.root,
            "--seed",
            odd_market,
        ]
    )
    assert_matches_sql(warehouse.read(table), statement, odd_market)


def test_worklist_excludes_refreshed_tickers(spark, odd_market, warehouse, capsys):
    path_args = ["--input", odd_market, "--warehouse", warehouse.root]
    for kind, run_day_args in [
        ("prices", ["--run-day", "2025-11-18"]),
        ("profiles", []),
    ]:
        main(["worklist", kind, *path_args, *run_day_args])
        assert "|AAA " in capsys.readouterr().out
        main([f"refresh-{kind}", *path_args, *run_day_args])
        main(["worklist", kind, *path_args, *run_day_args])
        assert "|AAA " not in capsys.readouterr().out


def test_fundamentals_refresh_preserves_industry_labels(
    spark, odd_market, warehouse, tmp_path
):
    (tmp_path / "labels.csv").write_text(
        "cik,industry\n0000000007,Semi\n8,Unknown company\n"
    )
    warehouse_args = ["--warehouse", warehouse.root]

    def load_company(name):
        (tmp_path / "seven.json").write_text(json.dumps(company(7, name)))
        main(
            [
                "refresh-fundamentals",
                "--input",
                odd_market,
                "--documents",
                str(tmp_path),
                *warehouse_args,
            ]
        )

    load_company("Old")
    main(["label-industries", str(tmp_path / "labels.csv"), *warehouse_args])
    load_company("New")
    assert_rows_equal(warehouse.read(ENTITIES), [(7, None, "New", "Semi")])


def test_sql_can_query_stream_output(spark, odd_market, warehouse, capsys):
    main(
        ["stream", "latest-bars", "--input", odd_market, "--warehouse", warehouse.root]
    )
    main(["sql", "SELECT ticker, dt FROM LATEST_BARS", "--warehouse", warehouse.root])
    assert "|SPY   |1999-12-31|" in capsys.readouterr().out


def test_watch_volume_prints_screen_results(spark, odd_market, warehouse, capsys):
    period_args = [
        "--recent",
        "2025-11-10",
        "2025-11-18",
        "--baseline",
        "2025-10-01",
        "2025-11-09",
    ]
    main(
        [
            "watch-volume",
            "--input",
            odd_market,
            "--warehouse",
            warehouse.root,
            *period_args,
            "--ratio",
            "0",
        ]
    )
    assert "|ZQVX " in capsys.readouterr().out


def test_lookup_commands_read_raw_input(spark, odd_market, capsys):
    main(["cik", "brk.b", "--input", odd_market])
    assert "|BRK-B |0000000030|" in capsys.readouterr().out
    main(["query", "worklist_counts", odd_market])
    assert "universe_count" in capsys.readouterr().out


def test_sql_parameter_types_are_inferred_from_literals(spark, warehouse, capsys):
    params = {"n": "3", "x": "0.1", "d": "2025-11-17", "t": "0012", "q": "'7'"}
    statement = "SELECT concat_ws(' ', typeof(:x), typeof(:d), typeof(:t), typeof(:q), :q) FROM range(9) LIMIT :n"
    param_args = [arg for pair in params.items() for arg in ("--param", *pair)]
    main(["sql", statement, *param_args, "--warehouse", warehouse.root])
    assert capsys.readouterr().out.count("double date string string 7") == 3


def test_follow_up_reports_prices_for_saved_screen(spark, warehouse, tmp_path, capsys):
    warehouse.table(PRICES).upsert(
        prices(spark, series("NA", close=[1, 10, 12, 99]), series("B", close=[1] * 4))
    )
    csv_lines = [
        "ticker,start_price,end_date,pct_change",
        "B,1,2025-01-08,0.2",
        "NA,8,2025-01-08,0.5",
    ]
    (tmp_path / "screen.csv").write_text("\n".join(csv_lines))
    param_args = (
        "--param min_change 0.1 --param leaders 1 --param since 2025-01-07".split()
    )
    main(
        [
            "follow-up",
            str(tmp_path / "screen.csv"),
            *param_args,
            "--warehouse",
            warehouse.root,
        ]
    )
    output_lines = [
        line.replace(" ", "")
        for line in capsys.readouterr().out.splitlines()
        if "2025" in line
    ]
    assert sorted(output_lines) == [
        "|1|NA|0.5|2025-01-07|10.0|NULL|0.25|",
        "|1|NA|0.5|2025-01-08|12.0|NULL|0.5|",
    ]


def test_refresh_price_folder_writes_files_and_loads_prices(
    spark, odd_market, warehouse, tmp_path
):
    main(
        [
            "refresh-price-folder",
            str(tmp_path / "files"),
            "--input",
            odd_market,
            "--warehouse",
            warehouse.root,
        ]
    )
    assert (tmp_path / "files" / "aaa.parquet").is_file() and not warehouse.read(
        PRICES
    ).isEmpty()
