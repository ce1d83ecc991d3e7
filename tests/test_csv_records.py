"""CSV records read in many small splits equal those of Python's CSV reader."""

from __future__ import annotations

import csv
import random
from collections import Counter

import pytest

from permitwise.sources.csv_records import csv_records, read_csv
from permitwise.sources.tables import read_permit_csv


@pytest.fixture
def small_splits(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def write_rows(path, rows, line_end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as out:
        csv.writer(out, lineterminator=line_end).writerows(rows)


def made_up_rows(seed: int, n: int) -> list[list[str]]:
    """Made-up cells with line breaks, doubled quotes, commas, and now and then one longer than several splits."""
    draw = random.Random(seed)
    piece = lambda: draw.choice(["a", "Ünit 7", 'say "no"', "x,y", "one\ntwo", "\n\n", "", '"', "plain text of some length"])
    rows = [[str(i), "".join(piece() for _ in range(draw.randint(0, 4))) + "z", piece() + "."] for i in range(n)]
    rows[n // 2][1] = "line of a very long cell\n" * 150 + "end"
    return rows


def test_records_do_not_depend_on_splits(spark, small_splits, tmp_path):
    whole = []
    for seed, line_end in ((1, "\n"), (2, "\n"), (3, "\r\n")):
        rows = made_up_rows(seed, 300)
        write_rows(tmp_path / f"part{seed}.csv", [["permit_id", "description", "jobaddress"], *rows], line_end)
        whole += rows
    found = read_csv(spark, str(tmp_path))
    assert csv_records(spark, str(tmp_path)).count() == len(whole)
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, whole))


def test_empty_lines_empty_files_and_open_quotes(spark, small_splits, tmp_path):
    (tmp_path / "a.csv").write_text('permit_id,description\n1,"x"\n\n2,\n3,"never closed\n4,y\n')
    (tmp_path / "b.csv").write_text("permit_id,description\n")
    found = {r["permit_id"]: r["description"] for r in read_csv(spark, str(tmp_path)).collect()}
    assert found.keys() == {"1", "2", "3"} and found["1"] == "x" and found["2"] is None and found["3"].startswith("never closed\n4,y")


def test_permit_export_keeps_known_columns(spark, small_splits, tmp_path):
    write_rows(tmp_path / "p.csv", [["permit_id", "jobaddress", "unknown"], *[[str(i), f"{i} Main St\nUnit {i}", "?"] for i in range(200)]])
    found = read_permit_csv(spark, str(tmp_path / "p.csv"))
    assert found.columns == ["permit_id", "jobaddress"]
    assert {tuple(r) for r in found.collect()} == {(i, f"{i} Main St\nUnit {i}") for i in range(200)}
