"""Test that the CLI exposes every job with its parameters and that the README documents each job."""

from pathlib import Path

import pytest

from starloom import cli
from starloom.jobs import JOBS
from starloom.operators.checks import QualityError
from starloom.sources.json_fields import Field
from starloom.sources.music import LISTEN_LOG, SONG_CATALOG
from tests.rows import append_feed_rows, make_play, song
from tests.support import collect_sorted_rows


@pytest.fixture
def run(spark, source, monkeypatch):
    """Seed the source with one song and a matching play, and return a CLI runner that uses the test Spark session."""
    append_feed_rows(source, SONG_CATALOG, [song("A")])
    append_feed_rows(source, LISTEN_LOG, [make_play(1)])
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main(args)


def parse(*args: str) -> dict:
    parsed_args = vars(cli.build_parser().parse_args(args))
    return {
        name: value
        for name, value in parsed_args.items()
        if name not in ("job", "output", "master")
    }


def test_loads_and_queries_warehouse(run, spark, source, target, tmp_path, capsys):
    run("star_warehouse_load", "--source", source, "--target", target)
    assert "S1" in capsys.readouterr().out
    output_path = str(tmp_path / "answer")
    query = "SELECT title, count(*) AS plays FROM songplay JOIN songs USING (song_id) GROUP BY title"
    run(
        "warehouse_query", "--target", target, "--query", query, "--output", output_path
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [("Harbour", 1)]


def test_failing_custom_check_raises_quality_error(run, source):
    checks = [
        "1=SELECT count(*) FROM songs",
        "0=SELECT count(*) FROM users WHERE level = 'free'",
    ]
    with pytest.raises(QualityError, match="Check 2 .* expected 0, found 1"):
        run("dq_null_gate", "--source", source, "--gate", "--checks", *checks)


def test_options_are_converted_to_parameter_types():
    assert parse("song_id_lookup", "--title", "t", "--length", "218.2") == {
        "title": "t",
        "length": 218.2,
    }
    assert parse("warehouse_session_plays", "--target", "t", "--session-id", "7") == {
        "target": "t",
        "session_id": 7,
    }
    assert (
        parse("stream_hourly_plays", "--source", "s", "--files-per-batch", "3")[
            "files_per_batch"
        ]
        == 3
    )
    assert (
        parse("star_hourly_backfill", "--source", "s", "--no-repeat-latest")[
            "repeat_latest"
        ]
        is False
    )
    assert parse("stage_run_month", "--source", "s", "--run-dates", "2019-01-01")[
        "run_dates"
    ] == ["2019-01-01"]
    assert parse("stage_log_json", "--source", "s", "--paths", "a.b:b:int")[
        "paths"
    ] == [Field("a.b", "b", "int")]


@pytest.mark.parametrize("job", ["star_lake_load", "lookup_session_item"])
def test_rejects_job_without_source_or_target(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job])
    assert "--source" in capsys.readouterr().err


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []
