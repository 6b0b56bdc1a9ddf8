import inspect
from datetime import date

import pytest

from eventshare import Calendar, Study, cli
from eventshare.plans.catalog import get_all_jobs
from tests.support import assert_rows, make_event, write_tables

PARSER = cli.build_parser()


def _parse_settings(command: str) -> dict:
    return cli.get_job_kwargs(PARSER.parse_args(command.split()))


def test_every_job_has_subcommand_with_matching_defaults():
    for name, job in get_all_jobs().items():
        parameters = list(inspect.signature(job).parameters.values())[2:]
        assert _parse_settings(f"{name} data") == {
            p.name: p.default for p in parameters
        }
    assert "similarity_report" in PARSER.format_help()


def test_options_build_nested_settings():
    options = "--anchor-day 2021-01-31 --slice-days 7 --codes 010 --any-countries"
    command = f"similarity_report data {options}"
    calendar = Calendar(date(2021, 1, 31), slice_days=7)
    assert _parse_settings(command)["study"] == Study(
        calendar, codes=("010",), countries=None
    )


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("similarity_report data --block-count 0", "block_count must be at least 1"),
        ("similarity_report nowhere", "nowhere/feed_events.parquet"),
        (
            "report_from_day_files data --downloads nowhere",
            "no download folder nowhere",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, capsys, command, message):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(command.split())
    assert exc_info.value.code == 2
    assert message in capsys.readouterr().err


def test_result_is_printed_or_saved(spark, tmp_path, capsys):
    data = write_tables(tmp_path, feed_events=[make_event("2020-05-30", "FRA", "036")])
    command = ["daily_prevalence", data, "--countries", "FRA"]
    cli.main(command)
    assert "2020-05-30|FRA" in capsys.readouterr().out
    cli.main([*command, "--save", f"{tmp_path}/out"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out"), [(date(2020, 5, 30), "FRA", 1, 1, 1.0)]
    )


def test_parses_iso_timestamp():
    settings = _parse_settings(
        "maintain_day_folder data --stream-from 2020-05-29T12:00"
    )
    assert str(settings["stream_from"]) == "2020-05-29 12:00:00"
