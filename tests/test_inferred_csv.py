"""CSV files without declared types: what is found for each column, and the tables stored from it."""

import datetime

from pyspark.sql import functions as F

from tablewright.sources import inferred
from tablewright.sources.store import TableStore

# made-up values
COLUMNS = {
    "whole": ["1", "-20", None, "9223372036854775807"],
    "beyond_64_bits": ["1", "9223372036854775808", None, "2"],
    "decimals": ["1", "2.50", "-.5", None],
    "spaced": ["1", "2\n", "3", "4"],
    "iso": ["2024-02-29", "2024-1-5", None, "1999-12-31"],
    "no_real_date": ["2023-02-29", "2024-01-05", None, None],
    "slashes": ["2024/2/29", "2024/01/5", None, None],
    "month_first": ["2/5/2024", "12/31/2024", None, None],
    "day_first": ["5/2/2024", "31/12/2024", None, None],
    "ambiguous": ["5/2/2024", "1/2/2024", None, None],
    "mixed_dates": ["2024-01-05", "1/5/2024", None, None],
    "empty": [None] * 4,
    "text": ["a, \"b\"", "line\nbreak", "NaN", ""],
    "a.dot": [None, None, "7", "8"],
}
FOUND = {
    "whole": ("bigint", None, "1"), "beyond_64_bits": ("double", None, "1"), "decimals": ("double", None, "1"), "spaced": ("string", None, "1"),
    "iso": ("date", "yyyy-MM-dd", "2024-02-29"), "no_real_date": ("string", None, "2023-02-29"), "slashes": ("date", "yyyy/M/d", "2024/2/29"),
    "month_first": ("date", "M/d/yyyy", "2/5/2024"), "day_first": ("date", "d/M/yyyy", "5/2/2024"), "ambiguous": ("date", "M/d/yyyy", "5/2/2024"),
    "mixed_dates": ("string", None, "2024-01-05"), "empty": ("string", None, None), "text": ("string", None, 'a, "b"'), "a.dot": ("bigint", None, "7"),
}


def quoted(value):
    return "" if value is None else '"' + value.replace('"', '""') + '"'


def write_files(folder, columns):
    """One CSV file of two rows each, named so that file order is row order."""
    folder.mkdir()
    rows = list(zip(*columns.values()))
    for i in range(0, len(rows), 2):
        lines = [",".join(columns), *(",".join(map(quoted, r)) for r in rows[i:i + 2])]
        (folder / f"part-{i}.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(folder)


def test_types_formats_and_samples(spark, tmp_path):
    files = {"things": write_files(tmp_path / "things", COLUMNS), "others": write_files(tmp_path / "others", {"n": ["4", "5"]})}
    report = inferred.load_inferred_csv(spark, files, str(tmp_path / "store")).collect()
    things = {r["column_name"]: tuple(r)[3:] for r in report if r["table_name"] == "things"}
    assert things == FOUND
    assert [r["ordinal"] for r in report if r["table_name"] == "things"] == list(range(1, len(COLUMNS) + 1))
    stored = TableStore(spark, str(tmp_path / "store")).read("things")
    assert {f.name: f.dataType.simpleString() for f in stored.schema} == {n: k for n, (k, _, _) in FOUND.items()}
    rows = stored.orderBy(F.col("text").desc()).collect()
    assert len(rows) == 4 and {r["text"] for r in rows} == set(COLUMNS["text"])
    assert {r["day_first"] for r in rows} == {datetime.date(2024, 2, 5), datetime.date(2024, 12, 31), None}
    assert {r["ambiguous"] for r in rows} == {datetime.date(2024, 5, 2), datetime.date(2024, 1, 2), None}
    assert {r["whole"] for r in rows} == {1, -20, None, 2**63 - 1}


def test_file_without_rows(spark, tmp_path):
    files = {"none": write_files(tmp_path / "none", {"a": ["1"]})}
    (tmp_path / "none" / "part-0.csv").write_text("a,b\n", encoding="utf-8")
    report = inferred.load_inferred_csv(spark, files, str(tmp_path / "store"))
    assert [tuple(r) for r in report.collect()] == [("none", "a", 1, "string", None, None), ("none", "b", 2, "string", None, None)]


def test_files_are_read_once_where_the_first_rows_suggest_the_types(spark, tmp_path, monkeypatch):
    rows_read, read = spark.sparkContext.accumulator(0), inferred.read_untyped_csv

    def counted(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def read_and_count(*args):
        raw, place = read(*args)
        return raw.mapInArrow(counted, raw.schema), place

    monkeypatch.setattr(inferred, "read_untyped_csv", read_and_count)
    things = write_files(tmp_path / "things", {"n": ["4", "5", None, "6"], "day": ["2024-01-05", None, "2024-02-29", None], "none": [None] * 4})
    inferred.load_inferred_csv(spark, {"things": things}, str(tmp_path / "store"))
    assert rows_read.value == 4 + 4  # the first rows, then all of them


def test_odd_values_after_the_first_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(inferred, "FIRST_ROWS", 1)
    # made-up values
    columns = {"huge": ["1.5", "1e999", "2.5", "-1"], "old": ["2024-01-05", "0000-02-29", "9999-12-31", "0001-1-1"],
               "no_month": ["1/2/2024", "0/2/2024", None, "3/4/2024"], "blank": ["7", "", "8", "9"], "signed": ["+7", "-0", "007", None]}
    things = write_files(tmp_path / "things", columns)
    report = inferred.load_inferred_csv(spark, {"things": things}, str(tmp_path / "store")).collect()
    assert {r["column_name"]: r["date_format"] or r["inferred_type"] for r in report} == {
        "huge": "string", "old": "yyyy-MM-dd", "no_month": "string", "blank": "string", "signed": "bigint"}
    stored = TableStore(spark, str(tmp_path / "store")).read("things").select("huge", "signed", F.col("old").cast("string")).collect()
    assert {r["huge"] for r in stored} == set(columns["huge"]) and {r["signed"] for r in stored} == {7, 0, None}
    assert {r["old"] for r in stored} == {"2024-01-05", "0000-02-29", "9999-12-31", "0001-01-01"}
