"""End-to-end CLI tests, from ingesting a folder of sheets to paging through the marts."""

import pytest

from fieldsky.cli import main
from fieldsky.schema import LOGGER_FEED
from tests.builders import at, sheet, table


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_cli(*arguments, status=0):
        assert (
            main(
                [
                    *map(str, arguments),
                    "--root",
                    str(tmp_path / "lake"),
                    "--env",
                    "prod",
                ]
            )
            == status
        )
        return capsys.readouterr().out

    return run_cli


def test_cli_workflow_end_to_end(spark, tmp_path, run):
    station_dir = tmp_path / "sheets" / "station_4"
    station_dir.mkdir(parents=True)
    # The malformed cell, the out-of-range day and the HTML error page are synthetic test data.
    (station_dir / "hourly2010.csv").write_bytes(
        sheet(2010, ["Dia;Horas;Tar", "32;1200;21.5", "32;1300;ERR", "400;0;1"])
    )
    (station_dir / "hourly2011.csv").write_bytes(b"<html>not found</html>")
    (tmp_path / "crops.csv").write_text("crop,base_temp_c,notes\noat,4.5,\n")

    report = run(
        "refresh",
        "--sheet-folder",
        station_dir.parent,
        "--crops",
        tmp_path / "crops.csv",
    )
    assert "hourly2011.csv" in report and "drought_index: built" in report
    assert "4\t1997\tno_sheet" in report and "hourly2011.csv" in run("bad-sheets")
    pending = run(
        "pending", "--sheet-folder", station_dir.parent, "--current-year", 2012
    ).splitlines()
    assert pending[-3:] == [
        "4\t2009\tmissing\tFalse",
        "4\t2011\tmissing\tTrue",
        "4\t2012\tcurrent_year\tFalse",
    ]
    inventory = run("tables", "bronze")
    assert "Era 2 (2003–2016)" in inventory and "4\traw_2010\t3" in inventory
    assert "silver\tweather_data\t2\t1" in run("tables", "silver", "--counts")
    assert (
        run("sql", "SELECT max(tar_avg) AS hottest FROM prod_silver_weather_data")
        == "hottest\n21.5\n"
    )
    assert run("tables", "silver") == "weather_data: table\n"
    assert {"daily_summary: view", "extreme_events: table"} <= set(
        run("tables", "gold").splitlines()
    )
    assert "ERR" in run("preview", "raw_2010", "--station", 4)
    assert "2010-02-01 14:00:00" in run("page", "weather_data")
    assert "bad_time" in run("quarantine")
    assert run("test").count("passed") == 24
    assert "2010-02-01/2010-02-01" in run("spot-check", "--station", 4)
    assert "daily_summary: skipped" in run("transform", "--strict", status=1)
    assert "17.0" in run("page", "growing_degree_days", "--station", 4)

    correction = {
        "message_id": 1,
        "station_id": 4,
        "recorded_at": at("2010-02-01 14:00"),
        "tar_avg": 24.5,
    }
    table(spark, LOGGER_FEED, [correction], received_at=at("2010-02-02")).write.parquet(
        str(tmp_path / "feed")
    )
    assert "updated" in run("merge-feed", tmp_path / "feed")
    assert "20.0" in run("page", "growing_degree_days")
    assert "4\textreme_events" in run("reconcile", status=1)
    assert run("quality-control") == "flag\tcount\n"
    run("stream", "latest_conditions", "--source", tmp_path / "feed")
    assert (tmp_path / "lake" / "prod" / "gold" / "latest_conditions").is_dir()


def test_ingest_report_is_not_truncated(tmp_path, run):
    for station_id in range(60):
        (tmp_path / "sheets" / str(station_id)).mkdir(parents=True)
        (tmp_path / "sheets" / str(station_id) / "2024.csv").touch()
    assert (
        run("ingest", "--sheet-folder", tmp_path / "sheets", "--year", 2024).count(
            "\t2024\tunreadable\t"
        )
        == 60
    )


def test_query_writes_parquet_output(spark, data_root, tmp_path):
    assert (
        main(
            [
                "query",
                "wind_rose",
                "--data",
                str(data_root / "sf0.001"),
                "--output",
                str(tmp_path / "rose"),
            ]
        )
        == 0
    )
    assert "sector" in spark.read.parquet(str(tmp_path / "rose")).columns


@pytest.mark.parametrize(
    "arguments",
    [["transform", "--env", "staging"], ["page", "secrets"], ["ingest", "--force"]],
)
def test_rejects_invalid_arguments_before_running(arguments, tmp_path):
    with pytest.raises(SystemExit):
        main([*arguments, "--root", str(tmp_path)])
