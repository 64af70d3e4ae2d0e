import pytest

from martwright import cli
from tests.support import collect_sorted, records, write_exports


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda cores: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert cli.discover_jobs().keys() <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_saves_result(spark, tmp_path):
    source_dir = write_exports(
        tmp_path / "in",
        project=records("projectid planned_start_date", ("P1", "2024-01-01")),
    )
    cli.main(
        [
            "project_month_spine",
            source_dir,
            "--as-of",
            "2024-02-29",
            "--save",
            str(tmp_path / "out"),
        ]
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "out")), "month_key") == [
        (20240131,),
        (20240229,),
    ]


def test_snapshot_projects_uses_run_at_timestamp(sample_dir, tmp_path, capsys):
    cli.main(
        [
            "snapshot_projects",
            sample_dir,
            "--output-dir",
            str(tmp_path),
            "--run-at",
            "2025-07-01T06:00:00",
        ]
    )
    assert "2025-07-01 06:00:00" in capsys.readouterr().out


@pytest.mark.parametrize("job", ["load_sources", "stage_payroll"])
def test_unreadable_source_exits_with_clear_error_message(tmp_path, job):
    with pytest.raises(SystemExit, match="martwright: .*payroll can't be read"):
        cli.main([job, str(tmp_path)])
