import json
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from stakeline.cli import main
from stakeline.plans.catalog import get_all_plans
from stakeline.schemas import (
    BAR_RESPONSES,
    HISTORY_RESPONSES,
    MARKET_DAYS,
    PRICE_UPDATES,
)
from stakeline.sources.dated_table import DatePartitionedTable
from tests.support import (
    NOON,
    day,
    list_files_by_date,
    price,
    make_bar_response,
    collect_sorted_rows,
)

START, END = date(2022, 2, 8), date(2024, 2, 7)


def write_json_lines(path, rows, schema):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    lines = [
        json.dumps(record, default=lambda value: value.isoformat())
        for record in records
    ]
    path.write_text("\n".join(lines))
    return path


@pytest.fixture
def feed_options(spark, tmp_path):
    # Company names and closing prices are synthetic.
    (tmp_path / "list.csv").write_text(
        "company_name,symbol\nSocial Co.,FB\nUnquoted,NONE\n"
    )
    responses = [
        make_bar_response(1, "FB", START, 4),
        make_bar_response(2, "META", END, 6),
    ]
    return [
        f"--instruments={tmp_path}/list.csv",
        f"--responses={write_json_lines(tmp_path / 'responses.json', responses, BAR_RESPONSES)}",
        "--format=json",
        f"--output={tmp_path}/output",
        "--run-day=2024-02-08",
    ]


def test_run_prints_comparison_and_report(feed_options, capsys):
    assert main(["run", *feed_options, "--stake=100"]) == 0
    stdout = capsys.readouterr().out
    assert "change_percentage" in stdout
    assert "Greatest relative increase:  Social Co. (META)" in stdout
    assert "Current total investment (growth):  150.0" in stdout


def test_validation_failure_logs_error_and_exits_nonzero(feed_options, caplog):
    assert main(["run", *feed_options, "--strict"]) == 1
    assert "2 closes are missing" in caplog.text


def test_maintenance_commands_update_job_price_table(
    spark, frame, feed_options, tmp_path
):
    output_arg = f"--output={tmp_path}/output"
    table = DatePartitionedTable(spark, f"{tmp_path}/output/prices")
    table.append(frame([price("FB", START, 4.0)] * 2))
    calendar_path = write_json_lines(tmp_path / "days.json", [(END, True)], MARKET_DAYS)
    batch = [(1, 1, NOON, *price("NEW", END, 9.0))]
    updates_path = write_json_lines(tmp_path / "updates.json", batch, PRICE_UPDATES)
    update_args = ["update", output_arg, f"--updates={updates_path}", "--format=json"]

    assert main(["dedup", output_arg]) == 0
    assert main(["restate", output_arg]) == 0
    assert main(["catch-up", *feed_options, f"--market-days={calendar_path}"]) == 0
    assert main(update_args) == 0
    assert collect_sorted_rows(table.read(), "symbol", "price") == [
        ("META", 4),
        ("META", 6),
        ("NEW", 9),
    ]

    assert main([*update_args, "--replace-dates"]) == 0
    assert collect_sorted_rows(table.read(), "symbol", "price") == [
        ("META", 4),
        ("NEW", 9),
    ]


def test_backfill_populates_table_used_by_run(spark, feed_options, tmp_path, capsys):
    # Synthetic data: closing prices for 2019-01-02 and 2019-01-03.
    bars = [{"t": 1_546_387_200_000, "c": 2}, {"t": 1_546_473_600_000, "c": 3}]
    responses = [
        (1, "FB", date(2019, 1, 1), END, NOON, 200, json.dumps({"results": bars}))
    ]
    history_path = write_json_lines(
        tmp_path / "history.json", responses, HISTORY_RESPONSES
    )
    backfill_args = ["backfill", *feed_options[:-1], f"--responses={history_path}"]

    assert main(backfill_args) == 0
    assert "Growth %:  50.0" in capsys.readouterr().out
    files_after_backfill = list_files_by_date(tmp_path / "output/prices")
    assert main(backfill_args) == 0
    assert list_files_by_date(tmp_path / "output/prices") == files_after_backfill

    assert main(["run", *feed_options]) == 0
    assert "Growth %:  200.0" in capsys.readouterr().out
    assert main(["compact", f"--output={tmp_path}/output"]) == 0
    assert main(["preview", f"--output={tmp_path}/output"]) == 0
    assert capsys.readouterr().out.count("Social Co.") == 3


def test_maintenance_fails_when_price_table_is_missing(spark, tmp_path, caplog):
    assert main(["dedup", f"--output={tmp_path}"]) == 1
    assert "no price table" in caplog.text


def test_stream_processes_available_files_and_stops(spark, frame, tmp_path):
    frame([price("A", day(1), 2.0), price("A", day(2), 3.0)]).write.parquet(
        f"{tmp_path}/inbox/1"
    )
    path_args = [f"--inbox={tmp_path}/inbox", f"--output={tmp_path}/job"]
    assert main(["stream", "comparison", *path_args]) == 0
    comparison = spark.read.parquet(f"{tmp_path}/job/comparison")
    assert collect_sorted_rows(comparison, "symbol", "change_percentage") == [
        ("A", 50.0)
    ]


def test_query_writes_output_and_fails_if_path_exists(spark, data_dirs, tmp_path):
    args = [
        "query",
        "table_preview",
        "--data",
        data_dirs["odd"],
        f"--output={tmp_path}/out",
    ]
    assert main(args) == 0
    assert spark.read.parquet(f"{tmp_path}/out").count() == 20
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(get_all_plans())
