from datetime import UTC, datetime, timedelta

from adstrata.jobs.health import check_health
from adstrata.settings import load_settings
from tests.building import run_cli, payload


def get_unhealthy_components(feed, max_lag=None):
    results = check_health(feed.spark, load_settings(feed.settings()), max_lag)
    return {result.part for result in results if not result.healthy}


def run_streaming_and_batch_jobs(feed, *payloads):
    feed.send(*payloads)
    for mode in ("streaming", "batch"):
        assert run_cli(f"run --mode {mode} --settings {feed.settings()}") == 0


def test_fresh_install_reports_all_missing_components(feed, capsys):
    assert get_unhealthy_components(feed) == {"silver", "gold", "stream"}
    assert run_cli(f"health --settings {feed.settings()}") == 1
    assert capsys.readouterr().out.count("FAILED") == 3


def test_stale_or_future_watermark_is_unhealthy(feed):
    now = datetime.now(UTC)
    run_streaming_and_batch_jobs(feed, payload(now - timedelta(hours=2)))
    assert run_cli(f"health --settings {feed.settings()} --max-lag '3 hours'") == 0
    assert get_unhealthy_components(feed, "1 hour") == {"stream"}

    run_streaming_and_batch_jobs(feed, payload(round(now.timestamp() * 1000)))
    assert get_unhealthy_components(feed) == {"stream"}
