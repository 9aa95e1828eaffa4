"""Hand-built customers that sit on the boundary of each cleaning and feature rule."""

import io

import pandas as pd
import pytest

from clvforge.config import DEFAULT_CONFIG
from clvforge.operators.cleaning import clean_orders
from clvforge.operators.features import customer_features
from clvforge.schemas import FEATURE_COLUMNS, INVOICE_LINES

# Made-up invoice lines for the test; only the four columns the rules read matter.
GOLDEN_LINES = """CustomerID,InvoiceDate,Quantity,UnitPrice
A,01/10/11 09:00,2,10.00
A,01/10/11 15:00,1,5.50
A,03/01/11 09:00,4,10.00
A,04/01/11 09:00,-1,10.00
A,11/01/11 09:00,5,10.00
B,02/01/11 09:00,1,10.00
B,08/08/11 09:00,1,10.00
B,12/01/11 09:00,1,10.00
C,06/01/11 09:00,1,20.00
C,07/01/11 09:00,1,0.50
C,08/08/11 09:00,2,10.00
C,09/13/11 09:00,1,10.00
D,01/05/11 09:00,1,10.00
D,02/05/11 09:00,1,10.00
D,09/12/11 09:00,1,10.00
E,01/05/11 09:00,1,10.00
E,02/05/11 09:00,1,30.00
E,03/05/11 09:00,1,50.00
E,03/05/11 10:00,-2,5.00
E,12/01/11 09:00,3,0.00
F,01/05/11 09:00,1,7000.00
F,02/05/11 09:00,1,8000.00
F,12/20/11 09:00,100,1000.00
G,01/05/11 09:00,1,7000.00
G,02/05/11 09:00,1,8000.01
G,12/01/11 09:00,1,1.00
H,01/05/11 09:00,1,100.00
H,02/05/11 09:00,1,10.00
H,03/05/11 09:00,-1,20.00
H,12/01/11 09:00,1,1.00
I,01/05/11 09:00,-1,290000.00
I,02/05/11 09:00,1,150000.00
I,03/05/11 09:00,1,150000.00
I,12/01/11 09:00,1,1.00
J,01/05/11 09:00,-1,100.00
J,02/05/11 09:00,1,10.00
J,03/05/11 09:00,1,10.00
J,12/01/11 09:00,1,1.00
K,01/05/11 09:00,1,10.00
K,03/05/11 09:00,1,50.00
K,03/05/11 10:00,-2,5.00
K,12/01/11 09:00,1,1.00
L,12/01/10 09:00,1,10.00
L,12/1/10 9:30,1,5.00
L,12/01/11 09:00,1,1.00
,01/05/11 09:00,1,10.00
,02/05/11 09:00,1,10.00
,12/01/11 09:00,1,10.00
"""

CLEANED_ROWS = {"A": 4, "C": 4, "E": 2, "F": 3, "G": 3, "H": 4, "I": 4, "J": 4, "K": 2, "L": 2}

EXPECTED_FEATURES = """A,55.50,15.00,3,2,81,210,27.00,18.50,2.00,1,1,2,15.00,105.50,105.50
C,40.50,10.25,3,2,68,68,22.67,13.50,1.33,1,1,2,10.25,50.50,50.50
E,40.00,30.00,2,1,31,215,15.50,20.00,1.00,0,0,1,30.00,40.00,40.00
F,15000.00,8000.00,2,1,31,215,15.50,7500.00,1.00,0,0,1,8000.00,100000.00,115000.00
I,10000.00,150000.00,3,2,59,215,19.67,3333.33,0.33,1,1,2,100000.00,10001.00,10001.00
"""


@pytest.fixture(scope="module")
def golden_lines(spark):
    pdf = pd.read_csv(io.StringIO(GOLDEN_LINES), dtype={"CustomerID": "string", "InvoiceDate": "string"})
    rows = [
        (None, None, None, int(r.Quantity), r.InvoiceDate, float(r.UnitPrice),
         None if pd.isna(r.CustomerID) else str(r.CustomerID), None)
        for r in pdf.itertuples()
    ]
    return spark.createDataFrame(rows, INVOICE_LINES)


def test_cleaned_rows_per_customer(golden_lines):
    cleaned = clean_orders(golden_lines, DEFAULT_CONFIG)
    counts = {r["customer_id"]: r["count"] for r in cleaned.groupBy("customer_id").count().collect()}
    assert counts == CLEANED_ROWS


def test_two_spellings_form_one_order(golden_lines):
    cleaned = clean_orders(golden_lines, DEFAULT_CONFIG).filter("customer_id = 'L'").orderBy("order_date").collect()
    assert [(str(r.order_date), r.order_value) for r in cleaned] == [("2010-12-01", 15.0), ("2011-12-01", 1.0)]


def test_features_of_golden_customers(golden_lines):
    feats = customer_features(clean_orders(golden_lines, DEFAULT_CONFIG), DEFAULT_CONFIG)
    got = {r["customer_id"]: r for r in feats.collect()}
    expected = pd.read_csv(io.StringIO(EXPECTED_FEATURES), header=None, names=FEATURE_COLUMNS, dtype={"customer_id": str})
    assert sorted(got) == sorted(expected.customer_id)
    for e in expected.itertuples(index=False):
        g = got[e.customer_id]
        for col in FEATURE_COLUMNS[1:]:
            assert g[col] == pytest.approx(getattr(e, col), abs=0.005), (e.customer_id, col)
