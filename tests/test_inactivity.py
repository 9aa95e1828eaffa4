"""Reports of inactive customers against plain rules and the whole feed at once."""

import datetime as dt

from clvforge.sources.feed import declared_fields
from clvforge.sources.feed_ledger import FeedLedger
from clvforge.sources.tables import read_table
from clvforge.streaming.inactivity import INACTIVE_SPELLS_SQL, inactive_spells, run_inactivity_stream
from oracle import assert_same_rows

D = dt.date


def deliver(spark, folder, number, received, orders):
    """One made-up delivery with a line for every (customer, date text)."""
    lines = [f"{number}{i},10001,CUP,1,{day} 10:00,2.0,{customer},France" for i, (customer, day) in enumerate(orders)]
    rows = [(f"f{number}.csv", i, received, line) for i, line in enumerate(lines, 1)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, received_at timestamp, line string")
    df.coalesce(1).write.parquet(f"{folder}/part-{number}")


def spells(log):
    return sorted(tuple(r) for r in inactive_spells(log).collect())


def test_timers_late_files_and_restart(spark, sf001, tmp_path):
    fields = declared_fields(read_table(spark, sf001, "field_specs"))
    inbound, work = f"{tmp_path}/in", f"{tmp_path}/work"
    ledger = FeedLedger(spark, f"{tmp_path}/ledger", fields)

    def run():
        return run_inactivity_stream(spark, f"{inbound}/*", ledger, work)

    deliver(spark, inbound, 1, dt.datetime(2011, 1, 3), [("a", "01/01/11"), ("b", "01/01/11"), ("c", "01/01/11")])
    log = run()
    # c orders on its first inactive day, which prevents the spell; b on the day after.
    deliver(spark, inbound, 2, dt.datetime(2011, 4, 20), [("b", "04/03/11"), ("c", "04/02/11")])
    log = run()
    told = {r["customer_id"]: r["inactive"] for r in log.current(["customer_id"], ["inactive"], None).collect()}
    assert told == {"a": True, "b": False, "c": False}  # a was reported without a line of its own
    first = D(2011, 1, 1)
    assert ("a", first, D(2011, 4, 2), None) in spells(log)
    assert ("b", first, D(2011, 4, 2), D(2011, 4, 3)) in spells(log)
    assert not [s for s in spells(log) if s[:2] == ("c", first)]
    # A late file splits the time that a was away.
    deliver(spark, inbound, 3, dt.datetime(2011, 4, 25), [("a", "02/01/11")])
    log = run()
    assert [s for s in spells(log) if s[0] == "a"] == [("a", D(2011, 2, 1), D(2011, 5, 3), None)]
    before = spells(log)
    assert spells(run()) == before


def test_equals_the_whole_feed(spark, sf001, tmp_path):
    fields = declared_fields(read_table(spark, sf001, "field_specs"))
    feed = read_table(spark, sf001, "invoice_feed")
    feed.coalesce(1).write.parquet(f"{tmp_path}/in/all")
    log = run_inactivity_stream(spark, f"{tmp_path}/in/*", FeedLedger(spark, f"{tmp_path}/ledger", fields), f"{tmp_path}/work")
    assert assert_same_rows(inactive_spells(log), sf001, INACTIVE_SPELLS_SQL) > 0


def test_a_large_backlog_makes_batches_larger_not_more(spark, sf001, tmp_path):
    fields = declared_fields(read_table(spark, sf001, "field_specs"))
    for n in range(1, 6):
        deliver(spark, f"{tmp_path}/in", n, dt.datetime(2011, 1, n), [("a", f"01/0{n}/11")])
    ledger = FeedLedger(spark, f"{tmp_path}/ledger", fields)
    log = run_inactivity_stream(spark, f"{tmp_path}/in/*", ledger, f"{tmp_path}/work", full_batches=2)
    assert len(ledger.committed_steps()) == 2
    assert spells(log) == [("a", D(2011, 1, 5), D(2011, 4, 6), None)]
