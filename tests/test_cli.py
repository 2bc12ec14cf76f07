"""The command line lists the jobs and runs one of them into a Parquet folder."""

from __future__ import annotations

from streamloom.__main__ import jobs, main
from streamloom.plans import files, weather


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(jobs())
    assert {"weather_by_city_day", "read_sale_csv", "sale_file_rejects", "weather_topic_to_tables"} <= listed
    assert jobs()["weather_by_city_day"] is weather.weather_by_city_day


def test_unknown_job_is_refused(capsys):
    assert main(["run", "no_such_job", "/nowhere"]) == 2
    assert "unknown job" in capsys.readouterr().err


def test_run_writes_the_result(spark, sf001, tmp_path):
    out = str(tmp_path / "read_sale_csv")
    assert main(["run", "read_sale_csv", sf001, "--out", out]) == 0
    written = spark.read.parquet(out)
    expected = files.read_sale_csv(spark, sf001)
    assert written.schema.simpleString() == expected.schema.simpleString()
    assert sorted(written.collect(), key=repr) == sorted(expected.collect(), key=repr)
