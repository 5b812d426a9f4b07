import json
from datetime import UTC, datetime

import pytest

from tests.test_live_api import make_fake_opener, page
from wardhouse import cli
from wardhouse.jobs.catalog import JOBS
from wardhouse.sources.http_chains import HttpClient
from wardhouse.sources.live_api import LiveApi

SOURCE_URL = "https://clinic.example/r4"


def test_jobs_command_lists_every_job_with_description(capsys):
    cli.main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_run_command_accepts_parameters_and_writes_output(spark, odd_dir, tmp_path):
    command = [
        "run",
        "daily_inpatient_census",
        "--data",
        odd_dir,
        "--output",
        str(tmp_path / "out"),
    ]
    assert cli.main([*command, "--set", "first_day=2025-06-24"]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 7
    with pytest.raises(SystemExit, match="first_day, last_day"):
        cli.main([*command, "--set", "unknown=1"])


def test_age_is_computed_as_of_today_by_default(spark, odd_dir, tmp_path):
    cli.main(
        [
            "run",
            "gold_patient_snapshot",
            "--data",
            odd_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    row = (
        spark.read.parquet(str(tmp_path / "out"))
        .filter("birth_date IS NOT NULL")
        .first()
    )
    age_days = (datetime.now(UTC).date() - row.birth_date).days
    assert row.current_age * 365.25 == pytest.approx(age_days, abs=1.01)


def test_capped_fetch_reports_failure_and_backfill_resumes_it(
    spark, tmp_path, monkeypatch
):
    responses = {
        f"{SOURCE_URL}/Patient?_lastUpdated=2025-03-{day}": [page(None)]
        for day in ("08", "09", "10")
    }
    responses |= {
        f"{SOURCE_URL}/Patient?_lastUpdated=2025-03-09": [page(f"{SOURCE_URL}/2")],
        f"{SOURCE_URL}/2": [page(None)],
    }
    client = HttpClient(opener=make_fake_opener(responses))
    monkeypatch.setattr(cli, "_api", lambda _options: LiveApi(client, connections=2))
    run_args = [
        "--root",
        str(tmp_path),
        "--source-url",
        SOURCE_URL,
        "--date",
        "2025-03-10",
        "--resource",
        "Patient",
    ]
    assert cli.main(["fetch", *run_args, "--max-pages", "1"]) == cli.EXIT_FETCH_FAILED
    assert cli.main(["backfill", *run_args, "--since", "2025-03-09"]) == 0
    assert spark.read.text(str(tmp_path / "landing/Patient")).count() == 4


def test_daily_run_publishes_despite_failed_chains_and_backfill_fills_gaps(
    spark, tmp_path, monkeypatch, capsys
):
    def make_response(day):
        record = {"id": f"made-up-{day}", "meta": {"lastUpdated": day}, "sex": "other"}
        body = json.dumps({"entry": [{"resource": record}]})
        return f"{SOURCE_URL}/Patient?_lastUpdated={day}", [(200, body)]

    client = HttpClient(
        opener=make_fake_opener(dict(map(make_response, ["2025-03-01", "2025-03-10"])))
    )
    monkeypatch.setattr(cli, "_api", lambda _options: LiveApi(client, connections=2))
    storage_args = ["--root", str(tmp_path), "--database", "from_the_command_line"]
    run_args = [*storage_args, "--source-url", SOURCE_URL, "--date", "2025-03-10"]

    assert cli.main(["daily", *run_args]) == cli.EXIT_FETCH_FAILED
    assert "11 chains failed" in capsys.readouterr().out
    assert spark.table("from_the_command_line.gold_patient_snapshot").count() == 1

    cli.main(["backfill", *run_args, "--since", "2025-03-01", "--resource", "Patient"])
    cli.main(["refresh", *run_args])
    assert spark.table("from_the_command_line.gold_patient_snapshot").count() == 2
    assert spark.table("from_the_command_line.audit_log").count() == 4
    (tmp_path / "mapping.json").write_text('[["Patient", "gender", "sex"]]')
    cli.main(["remap", *run_args, "--mapping", str(tmp_path / "mapping.json")])
    cli.main(["publish", *run_args])
    assert (
        spark.table("from_the_command_line.gold_patient_snapshot").first().gender
        == "other"
    )
    cli.main(["status", *storage_args])
    assert "is_fresh" in capsys.readouterr().out
