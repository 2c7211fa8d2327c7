import inspect
import json
from pathlib import Path

import pytest

from feedgauge import cli
from feedgauge.sources.outbox import Outbox

SUMMARY_MAINTENANCE_COMMANDS = (
    cli.repair_summary,
    cli.register_summary,
    cli.export_summary,
)
SEPARATELY_TESTED_COMMANDS = (*SUMMARY_MAINTENANCE_COMMANDS, cli.load_database_summary)
CHECK_COMMANDS = (
    cli.check_feed,
    cli.check_segments,
    cli.check_messenger,
    cli.check_readings,
)


@pytest.fixture
def run(spark, data_dir, folder, monkeypatch):
    """Return a function that runs a job through the CLI with valid values for its required options."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    snapshot_dir = data_dir / "sf0.001"
    Path(folder, "exports").mkdir()
    Path(folder, "exports", "a.tsv").write_text("\n")
    option_values = {
        "run_date": "2022-04-20",
        "run_time": "2022-04-20T18:10",
        "since": "2022-04-20T12:00",
        "first": "2022-04-04",
        "last": "2022-04-10",
        "feed": snapshot_dir / "feed_actions.parquet",
        "messages": snapshot_dir / "message_actions.parquet",
        "readings": snapshot_dir / "metric_readings.parquet",
        "register": snapshot_dir / "experiments.parquet",
        "incidents": snapshot_dir / "known_incidents.parquet",
        "source": f"{folder}/connection.json",
        "requests": snapshot_dir / "notice_queue.parquet",
        "lines": snapshot_dir / "feed_export_lines.parquet",
        "exports": f"{folder}/exports",
        "connection": f"{folder}/connection.json",
        "load_id": "first",
        "name": "nightly_summary",
        "database": "default",
        "text": "SHOW TABLES IN {db}",
        **{name: f"{folder}/out/{name}" for name in ("table", "outbox", "output")},
    }

    def run_job(job, *extra_args):
        _, *parameters = inspect.signature(job).parameters.values()
        required = [
            option.name for option in parameters if option.default is option.empty
        ]
        options = [
            f"--{name.replace('_', '-')}={option_values[name]}" for name in required
        ]
        cli.main([job.__name__.replace("_", "-"), *options, *extra_args])

    return run_job


@pytest.mark.parametrize(
    "job", [job for job in cli.JOBS if job not in SEPARATELY_TESTED_COMMANDS]
)
def test_job_runs_and_writes_output(run, folder, job):
    run(job)
    assert job in CHECK_COMMANDS or any(Path(folder, "out").rglob("*.parquet"))


def test_report_and_feed_check_accept_persisted_tables(spark, run, folder):
    run(cli.update_first_seen)
    run(cli.report, f"--first-seen={folder}/out/table")
    run(cli.check_feed, f"--history={folder}/history")
    assert Outbox(spark, f"{folder}/out/outbox").holds("report:2022-04-19")
    assert not spark.read.parquet(f"{folder}/history").isEmpty()


def test_error_lists_missing_required_options(capsys):
    with pytest.raises(SystemExit):
        cli.main(["report", "--run-date", "2022-04-20"])
    assert "--feed, --messages, --outbox" in capsys.readouterr().err
