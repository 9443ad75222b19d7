"""The command-line entry lists the jobs and writes a job's result."""

import tempfile

import pytest

from marketlens.__main__ import job_names, main


def test_lists_every_job(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert {"order_training", "seller_training", "profit_what_if"} <= set(listed)


def test_writes_a_result(spark, sf0001):
    out = f"{tempfile.mkdtemp(prefix='cli-')}/top"
    main(["top_sellers_by_revenue", sf0001, "--output", out])
    assert spark.read.parquet(out).count() >= 10


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
