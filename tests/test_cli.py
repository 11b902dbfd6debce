import json

import pyarrow.parquet as pq
import pytest

from epistrata import cli
from epistrata.plans import ingestion_sql
from tests.support import day, file_name_for_day, run_sql


@pytest.fixture
def call(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_cli(*args, status=0):
        assert cli.main([str(arg) for arg in args]) == status
        return capsys.readouterr().out

    return run_cli


def test_end_to_end_run_check_sql_charts_and_report(call, landing, tmp_path):
    store = tmp_path / "store"
    date_range = f"{day(0)}..{day(2)}"
    (landing / file_name_for_day(0)).write_text(
        "Country/Region,Confirmed\nUS,1\nIvory Coast,2\n"
    )
    (landing / file_name_for_day(2)).write_text("Confirmed,Country_Region\n8,US\n")

    call("init", store)
    report = json.loads(call("run", store, landing, date_range))
    assert report["bronze"]["not_loaded"] == {file_name_for_day(1): "missing"}
    assert report["gold"] == {
        "dates_added": 2,
        "locations_added": 2,
        "facts_computed": 3,
    }

    assert (
        len(json.loads(call("check", store, "--days", date_range, "--min-raw-rows", 2)))
        == 11
    )
    failed_checks = {
        check["test_name"]
        for check in json.loads(call("check", store, status=1))
        if not check["passed"]
    }
    assert failed_checks == {"raw_volume", "date_range"}

    query = "SELECT confirmed FROM conformed_cases WHERE array_contains(:names, country_region) AND report_date < :end"
    parameters = json.dumps(
        {"names": ["Cote d'Ivoire", "' OR true --"], "end": str(day(1))}
    )
    call(
        "sql", store, query, "--parameters", parameters, "--output", tmp_path / "answer"
    )
    assert pq.read_table(tmp_path / "answer").to_pylist() == [{"confirmed": 2}]

    assert "|daily         |new_cases            |2021-03-03|7.00 |" in call(
        "charts", store
    )
    assert "|United States |NULL          |2021-03-02|2021-03-02|" in call(
        "report", store, "reporting_gaps"
    )


def test_rejected_batch_fails_command_until_invalid_rows_are_quarantined(
    call, landing, tmp_path
):
    store = tmp_path / "store"
    (landing / file_name_for_day(0)).write_text(
        "Country_Region,Confirmed\nAland,1\n ,2\n"
    )
    call("ingest", store, landing, day(0))
    assert json.loads(call("silver", store, status=1))["failed_checks"] == {
        "country_region: blank": 1
    }
    assert json.loads(call("silver", store, "--gate", "row"))["rows_set_aside"] == 1
    assert json.loads(call("gold", store))["facts_computed"] == 1
    assert json.loads(call("repair", store, "reloads")) == {"files": 0}


def test_legacy_warehouse_is_imported_and_backfilled_from_archive(
    call, awkward_dir, tmp_path
):
    store = tmp_path / "store"
    call("init", store, "--copy", awkward_dir)
    report = json.loads(call("backfill", store, awkward_dir))
    assert (
        report["rows_loaded"]
        == len(run_sql(ingestion_sql.RESUMED_ROWS, awkward_dir))
        > 0
    )


def test_nonexistent_store_exits_with_error(call, tmp_path):
    with pytest.raises(SystemExit, match="no store"):
        call("charts", tmp_path / "typo")
