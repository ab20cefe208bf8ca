from chargebase.__main__ import available_jobs, main


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["--list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(available_jobs()) >= 70
    assert all(line.split(": ", 1)[1] for line in lines)


def test_runs_a_job_to_parquet(spark, small_dir, tmp_path):
    out = str(tmp_path / "top")
    assert main(["top_cities", small_dir, out]) == 0
    rows = spark.read.parquet(out).collect()
    assert 0 < len(rows) <= 5
