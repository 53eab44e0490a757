"""Folders of CSV files against Python's own CSV reader. All records are made up."""

from __future__ import annotations

import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from incidentlab import preset
from incidentlab.plans.deliveries import load_csv_folder
from incidentlab.sources import csv_folder

ODD = ["plain", "", " spaced ", "a,b", 'say "so"', "two\nlines", "\n\n", 'q"\n,"', "tab\tback\\slash", "café", "cr\r\nlf", '"', "x" * 3000]


def write_file(path, rows, columns, break_as="\n", mark=""):
    out = io.StringIO()
    csv.writer(out, lineterminator=break_as).writerows([columns, *[[row[c.strip().lower().replace(" ", "_")] for c in columns] for row in rows]])
    data = (mark + out.getvalue()).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(data) if path.suffix == ".gz" else data)


@pytest.fixture
def delivery(tmp_path):
    """Three files of 200 records each with odd text, one of them gzip, with other orders and names of columns."""
    pick, rows = random.Random(8), []
    for i in range(600):
        row = dict.fromkeys(preset.RAW_COLUMNS, "") | {"id": str(i), "case_number": f"J{i}", "updated_on": "01/02/2024 03:04:05 PM"}
        rows.append(row | {c: pick.choice(ODD) for c in ("description", "location_description", "block")} | {"beat": "0111", "latitude": "41.5"})
    names = preset.RAW_COLUMNS
    write_file(tmp_path / "in/a.csv", rows[:200], names)
    write_file(tmp_path / "in/deep/b.csv.gz", rows[200:400], [c.title().replace("_", " ") for c in reversed(names)])
    write_file(tmp_path / "in/c.csv", rows[400:], [*names[7:], *names[:7]], break_as="\r\n", mark="\ufeff")
    (tmp_path / "in/notes.txt").write_text("not a CSV file\n")
    return tmp_path / "in", rows


@pytest.mark.parametrize("piece_lines", [1, 16])
def test_folder_equals_a_plain_reader(spark, delivery, monkeypatch, piece_lines):
    """With small splits and pieces, many records go over a border, and some over several."""
    folder, rows = delivery
    monkeypatch.setattr(csv_folder, "PIECE_LINES", piece_lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        lines = csv_folder.read_csv_lines(spark, str(folder))
        assert spark.read.text(str(folder / "a.csv")).rdd.getNumPartitions() > 5
        starts = {(r.delivery_file[-5:], r.line_no): r.line for r in lines.collect()}
        got = {r.id: r for r in load_csv_folder(spark, str(folder)).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got.keys() == set(range(600))
    for want in rows:
        row = got[int(want["id"])]
        assert all(row[c] == (want[c] or None) for c in ("description", "location_description", "block", "case_number", "iucr"))
        assert (row.beat, row.latitude) == (111, 41.5)
    raw = (folder / "a.csv").read_text(newline="").split("\n")
    assert all(raw[at - 1] == line.split("\n")[0] for (name, at), line in starts.items() if name == "a.csv")


def test_malformed_records_are_set_aside_and_counted(spark, tmp_path):
    head, good = ",".join(preset.RAW_COLUMNS), "1,J1," + "," * 16 + "now,,,"
    (tmp_path / "a.csv").write_text(f'{head}\n{good}\n\ntoo,few\n,J2{good[4:]}\n{good[:5]}"open,\nnever closed\n')
    table = load_csv_folder(spark, str(tmp_path))
    assert [r.id for r in table.collect()] == [1]
    beside = table.inputFiles()[0].rpartition("/incidents/")[0]
    found = {(r.delivery_file[-6:], r.line_no, r.reason) for r in spark.read.parquet(f"{beside}/quarantine").collect()}
    assert found == {("/a.csv", 4, "field count"), ("/a.csv", 5, "id"), ("/a.csv", 6, "field count")}
    assert {tuple(r) for r in spark.read.parquet(f"{beside}/quarantine_counts").collect()} == {("field count", 2), ("id", 1)}


def test_very_long_fields(spark, tmp_path):
    texts = ["x" * 1_000_000, "a,\n" * 300_000]
    rows = [dict.fromkeys(preset.RAW_COLUMNS, "1") | {"id": str(i), "description": text} for i, text in enumerate(texts)]
    write_file(tmp_path / "long.csv", rows, preset.RAW_COLUMNS)
    got = load_csv_folder(spark, str(tmp_path)).orderBy("id").select(F.sha2("description", 256)).collect()
    want = spark.createDataFrame([(t,) for t in texts], "t string").select(F.sha2("t", 256)).collect()
    assert got == want


def test_folders_without_files_and_headers_without_columns_fail(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_csv_folder(spark, str(tmp_path))
    (tmp_path / "a.csv").write_text("id,case_number\n1,J1\n")
    with pytest.raises(ValueError, match="lacks or repeats"):
        load_csv_folder(spark, str(tmp_path))
