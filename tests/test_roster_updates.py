import datetime

import pytest

from tablewright.operators.contracts import ContractViolation
from tablewright.plans import hr, roster_updates
from tablewright.sources.store import TableStore


def employee(number, department="Sales", head="Ada", branch="North", salary=1000.0, active="Si", name=None):
    return (f"E{number}", name or f"Name {number}", department, head, branch, "2020/1/5", salary, 0.1, 3, active, 4.0)


def extract(spark, *rows):
    return spark.createDataFrame(list(rows), hr.ROSTER_SCHEMA)


FIRST = [employee(1), employee(2, salary=2000.0), employee(3, "Legal", "Eve", "South"), employee(3, "Legal", "Eve", "South")]
# E1 only differs in white space and case, E2 has moved, E4 is new as are its department and branch
LATER = [
    employee(1, active=" SI ", name=" Name 1", head="Bob"), employee(2, branch="South", salary=2000.0, head="Bob"),
    employee(4, "Audit", "Kim", "East"), employee(4, "Audit", "Kim", "East")]


@pytest.fixture()
def loaded(spark, scratch):
    root = f"{scratch}/model"
    hr.load_hr(spark, extract(spark, *FIRST), root)
    return root


def test_merge_updates_adds_and_keeps(spark, loaded):
    found = {r[0]: tuple(r)[1:] for r in roster_updates.merge_extract(spark, loaded, extract(spark, *LATER)).collect()}
    assert found == {"departments": (2, 1, 1, 3), "branches": (2, 1, 0, 3), "employees": (3, 1, 1, 4)}
    store = TableStore(spark, loaded)
    assert {tuple(r) for r in store.read("departments").collect()} == {(1, "Legal", "Eve"), (2, "Sales", "Bob"), (3, "Audit", "Kim")}
    assert {tuple(r) for r in store.read("branches").collect()} == {(1, "North"), (2, "South"), (3, "East")}
    places = {r["employee_id"]: (r["id_department"], r["id_branch"]) for r in store.read("employees").collect()}
    assert places == {"E1": (2, 1), "E2": (2, 2), "E3": (1, 2), "E4": (3, 3)}

    again = {r[0]: tuple(r)[1:] for r in roster_updates.merge_extract(spark, loaded, extract(spark, *LATER)).collect()}
    assert again == {"departments": (3, 0, 0, 3), "branches": (3, 0, 0, 3), "employees": (4, 0, 0, 4)}


@pytest.mark.parametrize("rows,error", [
    ([employee(1), employee(1, salary=5.0)], ValueError),
    ([employee(1), employee(2, head="Bob")], ValueError),
    ([employee(1, active="Maybe")], ContractViolation),
], ids=["two values", "two heads", "broken rule"])
def test_faulty_extract_changes_nothing(spark, loaded, rows, error):
    run = TableStore(spark, loaded).current_run()
    with pytest.raises(error):
        roster_updates.merge_extract(spark, loaded, extract(spark, *rows))
    assert TableStore(spark, loaded).current_run() == run


def test_history_has_a_version_per_change(spark, scratch):
    root = f"{scratch}/history"
    missing = employee(5, salary=None)
    roster_updates.extend_history(spark, root, extract(spark, *FIRST, missing), "2025-11-01")
    later = [employee(1, active=" SI "), employee(2, branch="South", salary=2000.0), employee(4), missing]
    history = roster_updates.extend_history(spark, root, extract(spark, *later), "2026-01-01")
    old, new = datetime.date(2025, 11, 1), datetime.date(2026, 1, 1)
    versions = {(r["employee_id"], r["branch"], r["valid_from"], r["valid_to"], r["is_current"]) for r in history.collect()}
    assert versions == {
        ("E1", "North", old, None, True), ("E2", "North", old, new, False), ("E2", "South", new, None, True),
        ("E3", "South", old, None, True), ("E4", "North", new, None, True), ("E5", "North", old, None, True)}

    run = TableStore(spark, root).current_run()
    for rows, date in ((later, "2026-01-01"), ([*FIRST, missing], "2025-11-01")):
        assert roster_updates.extend_history(spark, root, extract(spark, *rows), date).count() == 6
    assert TableStore(spark, root).current_run() == run
    with pytest.raises(ValueError, match="already has versions"):
        roster_updates.extend_history(spark, root, extract(spark, employee(1, branch="South")), "2025-12-01")


def test_merged_roster_reconciles(spark, small_folder):
    for r in roster_updates.hr_incremental_roster_query(spark, small_folder).collect():
        assert r["stored_rows"] == r["previous_rows"] + r["added_rows"]
        assert r["added_rows"] > 0
