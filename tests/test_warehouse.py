"""Tests for configuration, sources, the bronze layer and end-to-end CLI runs."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tapehouse import catalog
from tapehouse.cli import main
from tapehouse.plans.config import ConfigError, WarehouseConfig
from tests.builders import buy, order, write_tables
from tests.comparison import assert_same_rows

PROJECT_ROOT = Path(__file__).parents[1]

# All URLs and credentials here are dummy test values.
ENVIRONMENT = {
    "OUTPUT_PATH": "/reports",
    "MYSQL_CONNECTOR_PATH": "/jars/mysql.jar",
    "MONGO_CONNECTOR_VERSION": "0.0.0",
    "MONGODB_URI": "mongodb://reader:made-up-secret@documents.invalid",
    "MONGO_DB": "trading",
    "MONGO_COLLECTION": "orders",
    "MYSQL_URL": "jdbc:mysql://tables.invalid/market",
    "MYSQL_USER": "reader",
    "MYSQL_PASSWORD": "made-up-secret",
}

FILE_SETTINGS = """
output_path = "${FOLDER}/out"
company_info = { kind = "files", path = "${FOLDER}/companies.csv", format = "csv" }
market_index = { kind = "files", path = "${FOLDER}/index.csv", format = "csv" }

[order_docs]
kind = "files"
path = "${FOLDER}/orders.json"
format = "json"
options = { multiLine = true }
"""


def test_example_config_reads_secrets_from_environment():
    config = WarehouseConfig.from_file(
        PROJECT_ROOT / "warehouse.example.toml", ENVIRONMENT
    )
    assert config.output_path == "/reports"
    assert config.spark_settings["spark.jars"] == "/jars/mysql.jar"
    assert config.sources["order_docs"].collection == "orders"
    assert config.sources["market_index"].password == "made-up-secret"
    assert "made-up-secret" not in repr(config)


def test_config_error_lists_missing_environment_variables():
    environment = {
        name: value for name, value in ENVIRONMENT.items() if "MYSQL_U" not in name
    }
    with pytest.raises(ConfigError, match="not set: MYSQL_URL, MYSQL_USER$"):
        WarehouseConfig.from_file(PROJECT_ROOT / "warehouse.example.toml", environment)


def test_config_validation_reports_all_errors_at_once():
    settings = {
        "order_docs": {"kind": "files", "pth": "x"},
        "company_info": {"kind": "fax"},
    }
    with pytest.raises(ConfigError) as exc_info:
        WarehouseConfig.from_mapping(settings)
    reported_keys = [error.split()[0] for error in str(exc_info.value).split("; ")]
    assert reported_keys == [
        "output_path",
        "order_docs.pth",
        "order_docs.path",
        "company_info.kind",
        "market_index.kind",
    ]


def test_warehouse_runs_end_to_end_from_exported_files(spark, tmp_path, monkeypatch):
    lines = [
        {"ticker": "ACME", "action": "buy", "shares": 100, "price": 175.01},
        {"ticker": "ACME", "action": "sell", "shares": "300.5", "price": "175.05"},
        {"ticker": "ACME", "shares": "many", "price": 1},
    ]
    docs = [
        {"timestamp": "2024-10-01 09:00:00", "transactions": lines},
        {"user_id": "ann"},
    ]
    (tmp_path / "orders.json").write_text(json.dumps(docs, indent=2))
    (tmp_path / "companies.csv").write_text('ticker,company_name\nACME,"Acme, Inc."\n')
    (tmp_path / "index.csv").write_text(
        "timestamp,index_value\n2024-10-01 09:00:00,2277.8\n"
    )
    (tmp_path / "settings.toml").write_text(FILE_SETTINGS)
    monkeypatch.setenv("FOLDER", str(tmp_path))

    for _ in range(2):
        main(["warehouse", str(tmp_path / "settings.toml")])

    period_by_report = {
        "hourly_stock_data.csv": "2024-10-01 09:00:00",
        "daily_stock_data.csv": "2024-10-01",
        "monthly_stock_data.csv": "2024-10",
        "quarterly_stock_data.csv": "2024 Q4",
    }
    out_dir = tmp_path / "out"
    assert {path.name for path in out_dir.iterdir()} == {
        "bronze",
        "silver_hourly",
        *period_by_report,
    }
    for filename, period in period_by_report.items():
        rows = (out_dir / filename).read_text().splitlines()[1:]
        assert rows == [f'{period},ACME,"Acme, Inc.",175.04,400,2277.80']


def test_cli_passes_parameters_to_job(spark, tmp_path, out_dir):
    days = ["2025-01-02", "2025-01-03", "2025-01-04", "2025-01-06", "2025-01-07"]
    data_dir = write_tables(
        tmp_path, order_docs=[order(f"{day} 16:59:59") for day in days]
    )
    main(
        [
            "session_orders",
            data_dir,
            out_dir,
            "--first-day",
            days[1],
            "--last-day",
            days[3],
        ]
    )
    stored_df = spark.read.parquet(f"{out_dir}/session_orders")
    assert_same_rows(
        stored_df.select(F.day("timestamp"), "trading_day_no"), [(3, 1), (6, 2)]
    )


def test_cli_help_and_docs_list_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    pages = (
        (PROJECT_ROOT / name).read_text(encoding="utf-8")
        for name in ("README.md", "docs/jobs.md")
    )
    for text in (capsys.readouterr().out, *pages):
        assert [name for name in catalog.discover_jobs() if name not in text] == []
