"""Back-tests under stored parameter sets equal separate single-setting runs."""

import datetime as dt

from pyspark.sql import functions as F

from clvforge.config import DEFAULT_CONFIG, settings_from_table
from clvforge.operators.cleaning import clean_orders
from clvforge.plans import settings as per_setting
from clvforge.plans.pipeline import invoice_features
from clvforge.schemas import CUSTOMER_DAY_COLUMNS, FEATURE_COLUMNS
from clvforge.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_each_setting_equals_a_separate_run(spark, sf001):
    lines = read_table(spark, sf001, "invoice_lines")
    settings = settings_from_table(read_table(spark, sf001, "clv_settings"))
    assert {"default", "tight_caps", "strict_activity"} <= set(settings)
    feats = per_setting.features_per_setting(lines, settings).persist()
    days = per_setting.clean_orders_per_setting(lines, settings).persist()
    clips = {(r.setting_name, r.capped_column): r for r in per_setting.clip_counts(lines, settings).collect()}
    for name, cfg in settings.items():
        alone = invoice_features(lines, cfg)
        mine = feats.filter(F.col("setting_name") == name).select(*FEATURE_COLUMNS)
        assert _rows(mine) == _rows(alone), name
        assert _rows(days.filter(F.col("setting_name") == name).select(*CUSTOMER_DAY_COLUMNS)) == _rows(clean_orders(lines, cfg))
        n = alone.count()
        assert clips[(name, "frequency_btyd")].rows_total == n
        assert clips[(name, "monetary_btyd")].rows_clipped == alone.filter(F.col("monetary_btyd") > cfg.monetary_cap).count()
        assert clips[(name, "target_monetary")].rows_clipped == alone.filter(F.col("target_monetary") > cfg.target_cap).count()


def test_odd_lines_and_settings(spark):
    schema = (
        "InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate string, "
        "UnitPrice double, CustomerID string, Country string"
    )
    rows = [
        # made up: one day in two spellings, both positive before the cutoff
        ("1", "a", None, 2, "7/01/11 8:26", 3.0, "c1", None),
        ("2", "a", None, 1, "07/01/11 9:00", 2.5, "c1", None),
        ("3", "a", None, 5, "12/1/11 8:00", 4.0, "c1", None),
        ("3", "a", None, 5, "12/1/11 8:00", 4.0, "c1", None),
        ("4", "a", None, 1, "7/01/11 8:26", 3.0, None, None),
        ("5", "b", None, None, "12/2/11 8:00", 3.0, "c2", None),
        ("6", "b", None, 1, "6/02/11 8:00", None, "c2", None),
        ("7", "b", None, 4, "6/02/11 8:00", 1.0, "c3", None),
        ("8", "b", None, -1, "6/03/11 8:00", 1.0, "c3", None),
        ("9", "b", None, 3, "6/04/11 8:00", 1.0, "c3", None),
    ]
    lines = spark.createDataFrame(rows, schema)
    settings = {
        "default": DEFAULT_CONFIG,
        "nobody": DEFAULT_CONFIG.replace(min_positive_days=99),
        "lapsed_too": DEFAULT_CONFIG.replace(active_days=1000),
        "early": DEFAULT_CONFIG.replace(cutoff_date=dt.date(2011, 6, 4), active_days=1000, min_positive_days=1),
    }
    feats = per_setting.features_per_setting(lines, settings).persist()
    days = per_setting.clean_orders_per_setting(lines, settings).persist()
    assert days.count() > 0 and feats.count() > 0
    for name, cfg in settings.items():
        assert _rows(days.filter(F.col("setting_name") == name).drop("setting_name")) == _rows(clean_orders(lines, cfg)), name
        assert _rows(feats.filter(F.col("setting_name") == name).drop("setting_name")) == _rows(invoice_features(lines, cfg)), name
    clips = per_setting.clip_counts(lines, settings).collect()
    assert len(clips) == 3 * len(settings)
    assert {(r.rows_clipped, r.rows_total) for r in clips if r.setting_name == "nobody"} == {(0, 0)}
    assert per_setting.features_per_setting(lines.limit(0), settings).count() == 0


def test_tight_caps_change_only_clipped_columns(spark, sf001):
    from clvforge.plans.batch_jobs import customer_features_job, customer_features_tight_caps_job

    base = {r.customer_id: r for r in customer_features_job(spark, sf001).collect()}
    tight = {r.customer_id: r for r in customer_features_tight_caps_job(spark, sf001).collect()}
    assert base.keys() == tight.keys()
    clipped = 0
    for cid, r in tight.items():
        b = base[cid]
        for c in FEATURE_COLUMNS:
            if c.endswith("_clipped"):
                continue
            assert r[c] == b[c]
        assert r.frequency_btyd_clipped == min(b.frequency_btyd, 10)
        assert r.monetary_btyd_clipped == (1500.0 if b.monetary_btyd > 1500 else b.monetary_btyd_clipped)
        assert r.target_monetary_clipped == (12000.0 if b.target_monetary > 12000 else b.target_monetary)
        clipped += r.target_monetary_clipped != b.target_monetary_clipped
    assert clipped > 0
