"""Run parameters given on the command line."""

import datetime as dt

import pytest

from clvforge import __main__ as command
from clvforge.config import DEFAULT_CONFIG
from clvforge.plans import csv_run


@pytest.mark.parametrize(
    ("options", "changes"),
    [
        ([], {}),
        (["--cutoff-date", "2011-07-08", "--active-days", "30"], {"cutoff_date": dt.date(2011, 7, 8), "active_days": 30}),
        (["--max-monetary", "900.5", "--no-strict-dates"], {"max_monetary": 900.5, "strict_dates": False}),
    ],
)
def test_parameters_reach_the_csv_run(spark, monkeypatch, options, changes):
    calls = []
    monkeypatch.setattr(csv_run, "csv_to_predictions", lambda session, *given: calls.append(given))
    command.main(["predict", "--lines", "l", "--customers", "c", "--out", "o", *options])
    assert calls == [("l", "c", "o", DEFAULT_CONFIG.replace(**changes))]
