"""Records of CSV files that are read in several blocks."""

import csv
import io

import pytest
from pyspark.sql import functions as F

from cobbler.sources import csv_records
from cobbler.sources.csv_records import ends_inside, read_records
from cobbler.workspace import new_work_dir
from tests.test_landing import write_text

# Made-up cells that look like other parts of a CSV file.
CELLS = ["", "plain", 'say "x"', "two\nlines", '"\n"', ',"\n,', "a,b", '\n\n"', "1\n2,3\n4", 'x"y', "é\r\n", '{"a": "b"}']


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("broadcast_blocks", [csv_records.BROADCAST_BLOCKS, 0])
def test_blocks_of_one_file_give_the_same_records_as_the_whole(spark, small_blocks, monkeypatch, broadcast_blocks):
    monkeypatch.setattr(csv_records, "BROADCAST_BLOCKS", broadcast_blocks)
    rows = [[str(i), CELLS[i % 12], CELLS[i // 12 % 12], CELLS[i * 7 % 11]] for i in range(3000)]
    zone, text = new_work_dir(spark, "test"), io.StringIO()
    csv.writer(text, lineterminator="\n").writerows([["id", "a", "b", "c"], *rows])
    write_text(spark, f"{zone}/x.csv", text.getvalue())
    write_text(spark, f"{zone}/plain.csv", "id\n" + "".join(f"{i}\r\n\n" for i in range(3000)))
    found = read_records(spark, zone, lambda path: path).checkpoint()
    wide = found.where(F.col("path").endswith("x.csv")).orderBy("line_no").collect()
    assert [[c or "" for c in r["cells"][:4]] for r in wide] == rows
    assert [r["line_no"] for r in wide] == list(range(1, 3001)) and wide[0]["header"][:5] == ["id", "a", "b", "c", None]
    plain = found.where(F.col("path").endswith("plain.csv")).orderBy("line_no").collect()
    assert [(r["line_no"], r["cells"][0]) for r in plain] == [(i + 1, str(i)) for i in range(3000)]
    lines = csv_records.read_lines(spark, zone)
    assert lines.select("path", "start").distinct().count() > 10


def test_a_cell_longer_than_a_block_is_an_error(spark, small_blocks):
    zone = new_work_dir(spark, "test")
    write_text(spark, f"{zone}/x.csv", 'id\n"' + "line\n" * 3000 + '"\n')
    with pytest.raises(Exception, match="goes on through a whole block"):
        read_records(spark, zone, lambda path: path)


def test_an_open_cell_ends_with_its_file(spark):
    zone = new_work_dir(spark, "test")
    write_text(spark, f"{zone}/x.csv", 'id,t\n1,"a\nb')
    write_text(spark, f"{zone}/empty.csv", "")
    write_text(spark, f"{zone}/header.csv", "id,t\n")
    assert [(r["line_no"], r["cells"][0]) for r in read_records(spark, zone, lambda path: path).collect()] == [(1, "1")]


def test_quotes_open_a_cell_only_at_its_start():
    assert not ends_inside('12" shoe,5', False) and ends_inside('1,"a', False) and ends_inside('"a""', False)
    assert not ends_inside('""",x', True) and ends_inside('a","b', True) and ends_inside('""', True)
