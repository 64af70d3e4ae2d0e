from martwright import cli
from martwright.llm import queries


def test_cli_exposes_a_job_for_each_operator(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda cores: spark)
    jobs = cli.get_module_jobs(queries)
    cli.main(["chat_examples", sample_dir, "--save", str(tmp_path / "out")], jobs)
    assert len(jobs) == 10
    assert (
        spark.read.parquet(str(tmp_path / "out")).count()
        == queries.chat_examples(spark, sample_dir).count()
    )
