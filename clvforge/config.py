"""Run parameters of the cleaning and feature rules."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame


@dataclasses.dataclass(frozen=True)
class ClvConfig:
    """Parameters of one cleaning + featurization run.

    cutoff_date splits the observed period (features) from what follows;
    end_date anchors the activity test; the caps clip extreme values for
    models that are sensitive to them.
    """

    cutoff_date: dt.date = dt.date(2011, 8, 8)
    end_date: dt.date = dt.date(2011, 12, 12)
    active_days: int = 90
    min_positive_days: int = 2
    return_threshold: float = 1.0
    max_monetary: float = 15000.0
    frequency_cap: int = 600
    monetary_cap: float = 100000.0
    target_cap: float = 100000.0
    strict_dates: bool = True

    def replace(self, **changes) -> "ClvConfig":
        return dataclasses.replace(self, **changes)


DEFAULT_CONFIG = ClvConfig()

SETTING_FIELDS = (
    "cutoff_date",
    "end_date",
    "active_days",
    "min_positive_days",
    "return_threshold",
    "max_monetary",
    "frequency_cap",
    "monetary_cap",
    "target_cap",
)

# A parameter table is configuration, not data: refuse to pull an unbounded one.
MAX_SETTINGS_ROWS = 10_000


def _from_row(row) -> ClvConfig:
    d = row.asDict()
    return ClvConfig(
        cutoff_date=d["cutoff_date"],
        end_date=d["end_date"],
        active_days=int(d["active_days"]),
        min_positive_days=int(d["min_positive_days"]),
        return_threshold=float(d["return_threshold"]),
        max_monetary=float(d["max_monetary"]),
        frequency_cap=int(d["frequency_cap"]),
        monetary_cap=float(d["monetary_cap"]),
        target_cap=float(d["target_cap"]),
    )


def settings_from_table(settings: DataFrame) -> dict[str, ClvConfig]:
    """Read named parameter sets from a settings table (one row per name)."""
    rows = settings.select("setting_name", *SETTING_FIELDS).limit(MAX_SETTINGS_ROWS + 1).collect()
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(f"settings table holds more than {MAX_SETTINGS_ROWS} rows")
    out: dict[str, ClvConfig] = {}
    for r in rows:
        if r["setting_name"] in out:
            raise ValueError(f"setting {r['setting_name']!r} appears twice")
        out[r["setting_name"]] = _from_row(r)
    return dict(sorted(out.items()))
