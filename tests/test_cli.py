import logging
from itertools import combinations
from pathlib import Path

import pytest

from adstrata.cli.plans import available_plans
from adstrata.functions.times import utc
from adstrata.jobs import main
from adstrata.operators.windows import DEFAULT, PRODUCTION
from adstrata.settings import load_settings, parse_settings
from adstrata.sources import catalog
from adstrata.sources.layers import read_silver
from adstrata.sources.topics import EARLIEST, LATEST, KafkaTopic
from tests.building import (
    EVENTS_SCHEMA,
    EXPORT_SCHEMA,
    MESSAGES_SCHEMA,
    FileStreamHarness,
    run_cli,
    event,
    make_dataframe,
    make_message,
    payload,
    window,
)
from tests.comparing import assert_rows_equal

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"
MINIMAL_SETTINGS = {
    "source": {"path": "topic"},
    "paths": {"silver": "s", "gold": "g", "checkpoint": "c"},
}


def test_settings_default_to_one_minute_windows():
    settings = parse_settings(MINIMAL_SETTINGS)
    assert (settings.windowing, settings.start, settings.catalog) == (
        DEFAULT,
        EARLIEST,
        None,
    )


def test_example_settings_load():
    assert load_settings(str(EXAMPLES_DIR / "local.toml")).run_options.drain
    production = load_settings(str(EXAMPLES_DIR / "production.toml"))
    assert isinstance(production.source, KafkaTopic)
    assert (production.windowing, production.start) == (PRODUCTION, LATEST)
    retention = load_settings(str(EXAMPLES_DIR / "maintained.toml")).retention
    assert retention.cutoff(utc("2026-04-01 17:00")) == utc("2026-01-01")


@pytest.mark.parametrize(
    "change",
    [
        {"stream": {}},
        {"paths": {"silver": "s"}},
        {"streaming": {"windw": "1 minute"}},
        {"streaming": {"window": "1 month"}},
        {"streaming": {"start": "newest"}},
        {"streaming": {"until": "noon"}},
        {
            "streaming": {"commit_log": True},
            "paths": MINIMAL_SETTINGS["paths"] | {"late": "l"},
        },
        {"paths": MINIMAL_SETTINGS["paths"] | {"earlier_silver": "old"}},
        {"catalog": {"database": "ad-metrics", "table": "gold"}},
        {"retention": {"keep": "30 days", "table": "silver", "summary": "old"}},
    ],
)
def test_invalid_settings_are_rejected(change):
    with pytest.raises(ValueError):
        parse_settings(MINIMAL_SETTINGS | change)


def test_mode_is_required_and_validated(spark):
    for mode in ("", "--mode report"):
        with pytest.raises(SystemExit):
            run_cli(f"run {mode} --settings {EXAMPLES_DIR}/local.toml")
    with pytest.raises(ValueError, match="streaming or batch"):
        main.run(spark, "report", parse_settings(MINIMAL_SETTINGS))


def test_pipeline_and_maintenance_commands_end_to_end(spark, tmp_path, capsys, caplog):
    rows = [
        event("10:00", 1, 10.0),
        event("10:00:30", 1, 20.0),
        event("10:01", 1, 60.0),
    ]
    make_dataframe(spark, EVENTS_SCHEMA, [*rows, event("10:30", 2)]).write.parquet(
        f"{tmp_path}/events"
    )
    make_dataframe(
        spark, EXPORT_SCHEMA, [(2, 3.0, "2026-01-01 10:30:30")]
    ).write.parquet(f"{tmp_path}/export")
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        (EXAMPLES_DIR / "local.toml").read_text().replace("work/", f"{tmp_path}/")
    )

    with caplog.at_level(logging.INFO, "adstrata"):
        assert (
            run_cli(f"publish --events {tmp_path}/events --settings {settings_path}")
            == 0
        )
        assert run_cli(f"run --mode streaming --settings {settings_path}") == 0
        assert run_cli(f"run --mode batch --settings {settings_path}") == 0
    for log_message in (
        "sent 4 messages",
        "batch 1 wrote 2 rows",
        "input_rows=4",
        "wrote 1 users",
    ):
        assert log_message in caplog.text
    assert run_cli(f"report --path {tmp_path}/gold") == 0
    assert "Revenue $37.50, 3 events, 1 users" in capsys.readouterr().out

    compacted_path = f"{tmp_path}/days"
    assert run_cli(f"compact --source {tmp_path}/silver --target {compacted_path}") == 0
    assert (
        run_cli(
            f"rebuild-day --events {tmp_path}/events --silver {compacted_path} --day 2026-01-01"
        )
        == 0
    )
    assert (
        run_cli(
            f"backfill --export {tmp_path}/export --silver {compacted_path} --rejects {compacted_path}-x"
        )
        == 0
    )
    assert_rows_equal(
        read_silver(spark, compacted_path).filter("user_id = 2"),
        [(window("10:30"), 2, 2.0, 2)],
    )

    expire_command = f"expire --table aging --silver {compacted_path} --summary {compacted_path}-old --gold {tmp_path}/gold"
    for cutoff in ("2026-01-01T10:01", "2026-01-02", "2026-01-03"):
        assert run_cli(f"{expire_command} --before {cutoff}") == 0
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/gold"), [(1, 37.5, 3), (2, 2.0, 2)]
        )
    assert spark.table("aging").isEmpty()


def test_gold_includes_final_windows_of_retired_job_with_dedup_and_quarantine(
    spark, feed
):
    times = ["10:00", "10:00", "10:05", "10:05", "10:05:01", "2040-01-01"]
    feed.add(
        *(make_message(payload(time), offset) for offset, time in enumerate(times)),
        schema=MESSAGES_SCHEMA,
    )
    paths = {
        name: feed.path(name) for name in ("silver", "gold", "checkpoint", "quarantine")
    }
    settings = parse_settings(
        {
            "source": {"path": feed.inbox},
            "paths": paths | {"earlier_silver": [feed.path("final")]},
            "streaming": {"drain": True, "distinct": True, "state_partitions": 2},
        }
    )
    main.run(spark, "streaming", settings)
    assert (
        run_cli(
            f"retire --checkpoint {paths['checkpoint']} --final {feed.path('final')}"
        )
        == 0
    )
    main.run(spark, "batch", settings)
    assert_rows_equal(spark.read.parquet(paths["gold"]), [(1, 1.0, 3)])
    assert spark.read.parquet(paths["quarantine"]).count() == 1


def test_missing_input_fails_without_traceback(spark, tmp_path, capsys):
    assert run_cli(f"report --path {tmp_path}/missing") == 1
    assert "error: could not read gold" in capsys.readouterr().err
    assert run_cli(f"compact --source {tmp_path}/missing --target {tmp_path}/days") == 1
    assert "error: [PATH_NOT_FOUND]" in capsys.readouterr().err


def test_plans_can_be_listed_and_run(spark, recorded_dir, tmp_path, capsys):
    assert run_cli("plans") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(available_plans())
    assert run_cli(f"plan top_users {recorded_dir} --output {tmp_path}/top") == 0
    assert spark.read.parquet(f"{tmp_path}/top").count() == 20


def test_production_jobs_run_with_cli_arguments_only(spark, feed):
    feed.send(payload("10:00", 1, 10.0), payload("10:04", 1, 20.0), payload("10:15", 2))
    silver_path = feed.path("silver")
    database = catalog.create_scratch_database(spark)
    required_args_by_command = {
        "ingest --drain --state-partitions 2": [
            f"--source {feed.inbox}",
            f"--output {silver_path}",
            f"--checkpoint {feed.path('checkpoint')}",
            "--window '5 minutes'",
            "--watermark '10 minutes'",
        ],
        "publish-gold": [
            f"--silver {silver_path}",
            f"--gold {feed.path('gold')}",
            f"--database {database}",
            "--table gold",
        ],
    }
    for command, required_args in required_args_by_command.items():
        for incomplete_args in combinations(required_args, len(required_args) - 1):
            with pytest.raises(SystemExit):
                run_cli(" ".join([command, *incomplete_args]))
        assert run_cli(" ".join([command, *required_args])) == 0
    assert_rows_equal(spark.table(f"{database}.gold"), [(1, 15.0, 2)])


def test_events_are_published_incrementally_as_files_arrive(spark, feed, tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        (EXAMPLES_DIR / "local.toml").read_text().replace("work/", f"{tmp_path}/")
    )
    command = f"publish --events {feed.inbox} --settings {settings_path} --checkpoint {feed.path('sent')}"
    for expected_count, time in enumerate(["10:00", "10:01"], start=1):
        feed.add(event(time))
        assert run_cli(command) == 0
        assert spark.read.parquet(feed.path("topic")).count() == expected_count


def test_jobs_cut_over_at_configured_timestamp(spark, tmp_path):
    times = ["10:04:59", "10:05", "10:09", "10:30"]
    time_ranges = {
        "old": {"until": "2026-01-01 10:05"},
        "new": {"since": "2026-01-01 10:05"},
    }
    for (name, time_range), window_duration in zip(
        time_ranges.items(), ["1 minute", "5 minutes"]
    ):
        (tmp_path / name).mkdir()
        feed = FileStreamHarness(spark, tmp_path / name)
        feed.send(*map(payload, times))
        assert (
            run_cli(
                f"run --mode streaming --settings {feed.settings(window=window_duration, **time_range)}"
            )
            == 0
        )
    assert (
        run_cli(
            f"retire --checkpoint {tmp_path}/old/checkpoint --final {tmp_path}/final"
        )
        == 0
    )
    silver_df = read_silver(
        spark,
        *(f"{tmp_path}/{subdir}" for subdir in ("old/silver", "final", "new/silver")),
    )
    assert_rows_equal(
        silver_df, [(window("10:04"), 1, 1.0, 1), (window("10:05", 300), 1, 1.0, 2)]
    )
