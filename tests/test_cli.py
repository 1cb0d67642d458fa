from fieldhouse.__main__ import main


def test_command_line_saves_a_job_result(spark, sf001, tmp_path):
    out = str(tmp_path / "summary")
    main(["plans.models.venue_check_summary", sf001, "--save", out])
    saved = spark.read.parquet(out)
    assert sorted(r.check_name for r in saved.collect()) == ["not_null", "unique"]
