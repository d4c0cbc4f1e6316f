"""Tests for the command-line interface."""

import pytest

from tests import made_up
from tests.support import records, sample
from wickline import cli
from wickline.jobs.exports import candle_files, feature_files
from wickline.stores.table import Table


def test_lookback_query_requires_as_of_date(capsys):
    with pytest.raises(SystemExit):
        cli.parse_args(["candle_counts_approx", "in"])
    assert "--as-of" in capsys.readouterr().err


def test_help_lists_every_command():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_commands())


def test_query_result_is_printed_or_saved(spark, tmp_path, capsys):
    cli.main(["series_settings", sample("sf0.001")], spark)
    assert "requested_minutes" in capsys.readouterr().out
    cli.main(
        ["series_settings", sample("sf0.001"), str(tmp_path), "--format", "csv"], spark
    )
    assert (
        next(tmp_path.glob("*.csv")).read_text().startswith("symbol,requested_minutes,")
    )


def test_folders_command_lists_live_and_obsolete_directories(spark, tmp_path, capsys):
    for _ in range(2):
        Table(spark, str(tmp_path), {"id": "bigint"}).replace(spark.range(1))
    cli.main(["folders", str(tmp_path)], spark)
    assert (
        capsys.readouterr().out
        == f"live {tmp_path}/00000002-full\nobsolete {tmp_path}/00000001-full\n"
    )


@pytest.fixture
def saved(tmp_path):
    """Write synthetic response files: 2-day five-minute data, plus 7-day hourly data for one symbol."""
    (tmp_path / "saved").mkdir()
    for name, step_minutes, count in (
        ("A%2FB é_2", 5, 576),
        ("@_a_2", 5, 200),
        ("@_a_7", 60, 55),
    ):
        (tmp_path / "saved" / f"{name}.json").write_text(
            made_up.make_payload(0, "", 0, made_up.random_walk(count, 1), step_minutes)[
                "body"
            ]
        )
    (tmp_path / "saved" / "broken_2.json").write_bytes(b"\xff<html>")
    return str(tmp_path / "saved")


def test_report_from_loose_files_uses_cli_options(spark, saved, tmp_path):
    options = "--loose-files --interval 10m --total-candles 209 --min-required 99 --folds 3 --train-share 0.5"
    cli.main(
        ["direction_report", saved, str(tmp_path / "out"), *options.split()], spark
    )
    report_df = spark.read.json(f"{tmp_path}/out/predictions")
    summary_df = report_df.selectExpr(
        "symbol", "`interval`", "rows_used", "size(walk_forward_folds)"
    )
    assert records(summary_df, "symbol") == [
        ("A/B é", "10m", 160, 3),
        ("_a", "10m", 51, 1),
    ]


def test_rerun_on_saved_responses_overwrites_previous_output(spark, saved, tmp_path):
    command = ["saved_responses_to_report", saved, str(tmp_path / "out")]
    with pytest.raises(ValueError, match="interval"):
        cli.main([*command, "--interval", "1.5h"], spark)
    assert not (tmp_path / "out").exists()
    cli.main(command, spark)
    (tmp_path / "saved" / "@_a_7.json").write_text("{}")
    cli.main([*command, "--interval", "30m"], spark)
    assert spark.read.csv(f"{tmp_path}/out/candles", header=True).groupBy(
        "symbol"
    ).count().collect() == [("A/B é", 96)]
    assert spark.read.json(f"{tmp_path}/out/predictions").select(
        "symbol", "rows_used"
    ).collect() == [("A/B é", 47)]
    assert dict(spark.read.parquet(f"{tmp_path}/out/rejected").collect()) == {
        "_a": "too_short",
        "broken": "no_data",
    }


def test_export_stages_can_run_separately(spark, tmp_path):
    command = ["candle_feature_handoff", sample("sf0.001"), str(tmp_path), "--stage"]
    with pytest.raises(FileNotFoundError):
        cli.main([*command, "features"], spark)
    cli.main([*command, "candles"], spark)
    assert (
        candle_files(spark, str(tmp_path)).version()
        and not feature_files(spark, str(tmp_path)).version()
    )
    cli.main([*command, "features"], spark)
    assert feature_files(spark, str(tmp_path)).read().count() > 0
