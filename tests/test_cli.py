import json
import shlex

import pytest

from footfall import cli, schemas
from footfall.etl.report import read_report
from footfall.storage.stages import StageStore
from footfall.storage.warehouse import Warehouse
from footfall.streaming.slices import CountCountrySlices
from tests.golden_day import (
    EVENTS,
    EXPECTED_REPORT,
    make_timestamp,
    make_envelope,
    make_response_body,
)
from tests.helpers import make_df, rows


@pytest.fixture
def run(spark, tmp_path, countries, golden_events, capsys):
    """Provide a CLI runner that expands ``@`` to the test's temp directory and returns stdout."""
    countries.write.parquet(f"{tmp_path}/countries")
    golden_events.write.parquet(f"{tmp_path}/events")

    def run_command(line):
        cli.main([arg.replace("@", f"{tmp_path}/") for arg in shlex.split(line)])
        return capsys.readouterr().out

    return run_command


def test_pipeline_commands_run_end_to_end(spark, tmp_path, run):
    (tmp_path / "feed.json").write_text(
        json.dumps([make_envelope(event) for event in EVENTS[1:]])
    )
    (tmp_path / "more.jsonl").write_text(json.dumps(make_envelope(EVENTS[0])))
    run("land @landing @feed.json --layout array --strict")
    run("land @landing @more.jsonl --merge")
    run(
        "export @landing @logins --event login --timeperiod '2020-10-22 0:0:0::2020-10-22 0:11:0'"
    )
    assert spark.read.json(f"{tmp_path}/logins").count() == 2

    run("backfill @landing/raw_events @stages --grain hour")
    summary = run("clean @stages --countries @countries")
    assert summary == "3 rows were in conflict and 2 were deleted\n"
    assert run("update @stages --countries @countries") == "0 cleaned rows changed\n"
    run("load @stages @warehouse --countries @countries")
    update_command = (
        "update @stages --countries @countries --day 2020-10-22 --warehouse @warehouse"
    )
    assert run(update_command) == "0 facts changed\n"
    run("register @warehouse golden")
    assert spark.table("golden.fact_events").count() == 7
    run("repair @warehouse users")
    assert (
        spark.read.parquet(
            run("publish @warehouse --countries @countries").strip()
        ).count()
        == 7
    )
    assert (
        rows(read_report(spark, run("report @warehouse @report").strip(), "csv"))
        == EXPECTED_REPORT
    )

    run("truncate @stages RAW")
    run("reset @warehouse")
    store = StageStore(spark, f"{tmp_path}/stages")
    assert (store.raw.read().count(), store.preprocess.read().count()) == (0, 7)
    assert Warehouse(spark, f"{tmp_path}/warehouse").facts.read().isEmpty()


def test_refresh_filters_by_period(spark, run):
    report_path = run(
        "refresh @events @root --countries @countries --start '2020-10-22 00:15:00'"
    )
    by_user_type = read_report(spark, report_path.strip()).filter(
        "title = 'Events by User Type'"
    )
    assert rows(by_user_type, "label", "nevents") == [
        ("Authenticated", 1),
        ("Unauthenticated", 2),
    ]


def test_extract_from_recorded_responses(spark, tmp_path, run):
    fetch = (
        1,
        1,
        f"{make_timestamp('00:00')}::{make_timestamp('01:00')}",
        make_timestamp("01:00"),
        200,
        make_response_body(*EVENTS),
    )
    make_df(spark, schemas.RESPONSES, [fetch]).write.parquet(f"{tmp_path}/responses")
    assert run("extract @stages --responses @responses").startswith("0 failed")
    assert StageStore(spark, f"{tmp_path}/stages").raw.read().count() == len(EVENTS)


def test_extract_and_strict_refresh_fail_when_period_has_no_successful_fetch(
    spark, tmp_path, run
):
    fetch = (
        1,
        1,
        f"{make_timestamp('00:00')}::{make_timestamp('01:00')}",
        make_timestamp("01:00"),
        503,
        None,
    )
    make_df(spark, schemas.RESPONSES, [fetch]).write.parquet(f"{tmp_path}/responses")
    for command in (
        "extract @stages",
        "refresh-api @root --countries @countries --strict",
    ):
        with pytest.raises(SystemExit, match="1 stretches have had no good fetch"):
            run(f"{command} --responses @responses")
    assert not (tmp_path / "root" / "warehouse").exists()


def test_polling_resumes_from_previous_run(spark, tmp_path, run):
    run(
        "poll @stages --events @events --start '2020-10-22 0:0:0' --end '2020-10-22 0:5:0'"
    )
    run("poll @stages --events @events --end '2020-10-22 1:0:0'")
    assert StageStore(spark, f"{tmp_path}/stages").raw.read().count() == len(EVENTS) + 1


def test_stream_until_drained(spark, tmp_path, countries, run):
    run(
        "stream country-slices @events @live --countries @countries --drain --max-files 3"
    )
    counts = CountCountrySlices(spark, f"{tmp_path}/live", countries).result()
    assert sum(n for (n,) in rows(counts, "nevents")) == len(EVENTS)


def test_named_query(data_root, run):
    assert "Unauthenticated" in run(f"query events_by_user_type {data_root}/sf0.001")


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("export @landing @out --timeperiod yesterday", "expected a range"),
        ("backfill @events @stages --start 2020-10-22", "expected a time"),
        ("extract @stages --endpoint http://api.invalid", "both a start and an end"),
        ("report @nowhere @report", "not fully loaded"),
        ("stream star @events @live", "needs --countries"),
    ],
)
def test_invalid_commands_exit_with_error_message(run, line, message):
    with pytest.raises(SystemExit, match=message):
        run(line)
