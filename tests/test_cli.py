"""Tests for the command-line interface."""

import json
from datetime import UTC, datetime

import pytest

from tests.odd_fleet import HOT_ADDRESS, compute_certificate
from wattledger import cli
from wattledger.settings import ForecastSettings


def parse_plan_arguments(command_line):
    args = cli.build_parser().parse_args([*command_line.split(), "--data-dir", "lake"])
    return cli.build_plan_kwargs(cli.PLANS[args.plan], args)


def test_options_map_to_plan_kwargs():
    start_time = datetime.now(UTC)
    kwargs = parse_plan_arguments(
        "forecast_next_step_job --step-minutes 5 --emission-factor 0.3 --model-dir models"
    )
    assert kwargs["settings"] == ForecastSettings(step_minutes=5, emission_factor=0.3)
    assert (kwargs["model_dir"], kwargs["output_dir"]) == ("models", None)
    assert kwargs["now"] >= start_time
    assert not parse_plan_arguments("fingerprint_risk --no-check-fingerprints")[
        "policy"
    ].check_fingerprints
    assert parse_plan_arguments("device_details --devices 1 2")["devices"] == ["1", "2"]


@pytest.mark.parametrize(
    "command_line",
    [
        "ingest_job",
        "ingest_job --key-file nowhere",
        "kpi_range_report",
        "kpi_range_report --start x --end y",
    ],
)
def test_rejects_missing_or_invalid_key_file_and_time_range(command_line):
    with pytest.raises(SystemExit):
        parse_plan_arguments(command_line)


def test_runs_plan_and_writes_result(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    # Dummy key for this test.
    (tmp_path / "key").write_text("new key\n")
    options = f"--data-dir {odd_dir} --key-file {tmp_path}/key --result-dir {tmp_path}/out --result-format json"
    cli.main(["registry_active_devices", *options.split()])
    (record,) = (
        json.loads(part_file.read_text()) for part_file in tmp_path.glob("out/*.json")
    )
    assert record["certificate"] == compute_certificate(HOT_ADDRESS, "new key")


def test_help_shows_actual_default_stream_trigger(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["stream_quota_daily", "--help"])
    assert "default: available" in " ".join(capsys.readouterr().out.split())
