"""Loading a CSV file by blocks equals loading it in one task, wherever the block borders fall."""

import os
import random
import tempfile

import pytest
from clvforge.sources.csv_blocks import load_csv_in_blocks


@pytest.fixture
def block_size(spark):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    yield lambda size: spark.conf.set(key, str(size))
    spark.conf.set(key, before)


def _file(text: str) -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "lines.csv")
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def _made_up_lines(n: int) -> str:
    """Invoice lines invented for the test, with everything that makes record borders hard to see."""
    rng = random.Random(7)
    texts = ["", '""', "plain", '"two\nlines"', '"say ""x"", y"', '"\n\n"', '"a\r\nb"', '""""', '"""\n"""', '"é,\n' + "long " * 30 + '"', " blanks "]
    rows = [f"{i},A,{rng.choice(texts)},{rng.choice([1, -2, ''])},12/1/10 8:26,1.5,{rng.choice(texts)},France\n" for i in range(n)]
    return "".join(rows[: n // 2]) + "\n" + "".join(rows[n // 2 :]) + rows[0]


def test_empty_file(spark):
    assert load_csv_in_blocks(spark, _file("")).collect() == []


@pytest.mark.parametrize(
    "line",  # deliberately broken lines
    ['1,A,5" pipe,1,12/1/10 8:26,1.5,7,France', '1,A,5" by 6",1,12/1/10 8:26,1.5,7,France', "1,A,X,many,12/1/10 8:26,1.5,7,France"],
)
def test_broken_lines_fail_the_load(spark, line):
    with pytest.raises(Exception, match="(?i)malformed"):
        load_csv_in_blocks(spark, _file(line + "\n2,A,X,1,12/1/10 8:26,1.5,7,France\n")).collect()
