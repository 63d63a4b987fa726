"""The command line runs query jobs and delivery jobs."""

from __future__ import annotations

import glob

from amity.__main__ import main
from amity.operators.versions import current_reviews
from amity.sources.tables import Tables


def test_query_job_prints_rows(spark, sf001, capsys):
    main(["businesses_in_place", "--tables", sf001, "--show", "2", "--param", "place=Pittsburgh"])
    out = capsys.readouterr().out
    assert "business_id" in out and "Pittsburgh" in out


def test_delivery_job_writes_one_file(spark, sf001, workdir):
    out = str(workdir / "top")
    main(["top_review_contributors", "--tables", sf001, "--output", out, "--param", "k=3"])
    files = glob.glob(f"{out}/part-*")
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "Name                Contribution" and len(lines) == 4


def test_tables_are_written_where_told(spark, sf001, workdir):
    months, files = str(workdir / "months"), str(workdir / "files")
    main(["export_reviews_by_month", "--tables", sf001, "--output", months])
    assert spark.read.parquet(months).count() == current_reviews(Tables(spark, sf001).reviews).count()
    main(["read_delimited_with_header", "--tables", sf001, "--output", files])
    assert "stars" in spark.read.parquet(glob.glob(f"{files}/*review*")[0]).columns


def test_model_is_written_where_told(spark, sf001, workdir):
    main(["returning_reviewers", "--tables", sf001, "--output", str(workdir / "rows"),
          "--param", f"model_path={workdir / 'model'}"])
    assert (workdir / "model").is_dir() and spark.read.parquet(str(workdir / "rows")).count() > 0
