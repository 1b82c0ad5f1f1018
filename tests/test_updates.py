from collections import Counter
from decimal import Decimal

import pytest

from paylens.layouts import AMOUNT
from paylens.plans.updates import RepeatedRecordsError, apply_release_update
from paylens.workspace import Workspace

SCHEMA = f"record_id string, {AMOUNT} decimal(10,2), note string, other string"
D = Decimal


def release(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_an_update_replaces_the_table_and_keeps_earlier_versions(spark):
    # Made-up records: one stays, one moves a value between NULL columns, one is corrected, one goes, one comes.
    first = [("same", D("1.00"), None, None), ("moved", D("2.00"), "x", None), ("fixed", None, "a", "b"), ("gone", D("4.00"), "", "")]
    second = [("same", D("1.00"), None, None), ("moved", D("2.00"), None, "x"), ("fixed", D("3.00"), "a", "b"), ("new", D("5.00"), None, "")]
    ws = Workspace.fresh(spark)
    statuses = lambda df: {tuple(r) for r in df.collect()}
    assert statuses(apply_release_update(ws, release(spark, first))) == {(r[0], "added", None, r[1]) for r in first}
    changes = statuses(apply_release_update(ws, release(spark, second)))
    assert changes == {
        ("same", "unchanged", D("1.00"), D("1.00")),
        ("moved", "changed", D("2.00"), D("2.00")),
        ("fixed", "changed", None, D("3.00")),
        ("gone", "removed", D("4.00"), None),
        ("new", "added", None, D("5.00")),
    }
    assert Counter(map(tuple, ws.table("payments").collect())) == Counter(second)
    history = Counter(map(tuple, ws.table("payments_history").collect()))
    assert history == Counter((*row, 2) for row in first if row[0] != "same")

    # The same release again changes nothing.
    assert {r["status"] for r in apply_release_update(ws, release(spark, second)).collect()} == {"unchanged"}
    assert Counter(map(tuple, ws.table("payments").collect())) == Counter(second)
    assert Counter(map(tuple, ws.table("payments_history").collect())) == history

    # Back to the first: the history grows by the versions that are replaced now.
    apply_release_update(ws, release(spark, first))
    assert Counter(map(tuple, ws.table("payments").collect())) == Counter(first)
    added = Counter(map(tuple, ws.table("payments_history").collect())) - history
    assert added == Counter((*row, 3) for row in second if row[0] != "same")


def test_an_update_that_stopped_before_its_end_can_run_again(spark, monkeypatch):
    ws = Workspace.fresh(spark)
    first, second = [("a", D("1.00"), None, None)], [("a", D("2.00"), None, None)]
    apply_release_update(ws, release(spark, first))
    write, sql = Workspace.replace_partition, []

    def stop_after(self, *args):
        write(self, *args)
        sql.append(args[1])
        raise RuntimeError("stopped")

    monkeypatch.setattr(Workspace, "replace_partition", stop_after)
    with pytest.raises(RuntimeError):
        apply_release_update(ws, release(spark, second))
    assert sql == ["payments_history"] and [r[1] for r in ws.table("payments").collect()] == [D("1.00")]
    monkeypatch.undo()
    apply_release_update(ws, release(spark, second))
    assert [r[1] for r in ws.table("payments").collect()] == [D("2.00")]
    assert [tuple(r) for r in ws.table("payments_history").collect()] == [(*first[0], 2)]


def test_a_release_with_repeated_records_is_refused(spark):
    ws = Workspace.fresh(spark)
    apply_release_update(ws, release(spark, [("a", None, None, None)]))
    with pytest.raises(RepeatedRecordsError):
        apply_release_update(ws, release(spark, [("b", None, None, None)] * 2))
    assert [r[0] for r in ws.table("payments").collect()] == ["a"]


def test_an_empty_release_removes_all(spark):
    ws = Workspace.fresh(spark)
    assert apply_release_update(ws, release(spark, [])).count() == 0
    apply_release_update(ws, release(spark, [("a", None, None, None)]))
    assert [r["status"] for r in apply_release_update(ws, release(spark, [])).collect()] == ["removed"]
    assert ws.table("payments").count() == 0
