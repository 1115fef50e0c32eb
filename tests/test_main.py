"""The command-line runner finds jobs and writes or shows their results."""

import os

import pytest

from aerolake.__main__ import find_job, main
from aerolake.plans import reports
from tests.conftest import bag


def test_find_job():
    assert find_job("reports.delay_by_origin") is reports.delay_by_origin
    for bad in ["nope.delay_by_origin", "reports.missing", "reports", "reports._private"]:
        with pytest.raises(SystemExit):
            find_job(bad)


def test_main_writes_the_result(spark, sf001, scratch, capsys):
    out = os.path.join(scratch, "ranking")
    main(["reports.most_delayed_origins", sf001, "--out", out])
    assert bag(spark.read.parquet(out).collect()) == bag(reports.most_delayed_origins(spark, sf001).collect())
    main(["reports.delay_cause_totals", sf001, "--rows", "1"])
    assert "Weather" in capsys.readouterr().out
