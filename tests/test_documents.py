"""Document search and change application against a sequential reference."""

from __future__ import annotations

import os
import random

import pandas as pd
import pytest

from data_folders import data_root
from lendscope.plans import io_jobs
from lendscope.sources import documents as D
from lendscope.sources.tables import read_table


def sequential_apply(snapshot: pd.DataFrame, changes: pd.DataFrame) -> dict:
    """Apply the changes one at a time in change_id order (the definition of the batch)."""
    docs = {r["_id"]: dict(r) for r in snapshot.to_dict("records")}
    for ch in changes.sort_values("change_id").to_dict("records"):
        key = ch["_id"]
        if key is None or (isinstance(key, float) and pd.isna(key)) or key == "":
            continue
        if ch["op"] == "insert":
            if key not in docs:
                docs[key] = {"_id": key, "uid": ch["uid"], "status": ch["status"], "tags": ch["tags"],
                             "contact": ch["contact"], "updated_at": ch["changed_at"]}
        elif ch["op"] == "set":
            if key in docs:
                for f in ("status", "tags", "contact"):
                    v = ch[f]
                    if v is not None and not (isinstance(v, float) and pd.isna(v)):
                        docs[key][f] = v
                docs[key]["updated_at"] = ch["changed_at"]
        elif ch["op"] == "delete":
            docs.pop(key, None)
    return docs


def _norm(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    if hasattr(v, "tolist"):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, list):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "odd"])
def test_apply_changes_matches_sequential(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    snap = read_table(spark, folder, "applicant_docs")
    changes = read_table(spark, folder, "doc_changes")
    got = {r["_id"]: r.asDict(recursive=True) for r in D.apply_changes(snap, changes).collect()}
    want = sequential_apply(pd.DataFrame([r.asDict(recursive=True) for r in snap.collect()]),
                            pd.DataFrame([r.asDict(recursive=True) for r in changes.collect()]))
    assert set(got) == set(want)
    for key, doc in want.items():
        for f in ("uid", "status", "tags", "contact", "updated_at"):
            assert _norm(got[key][f]) == _norm(doc[f]), (key, f, got[key][f], doc[f])


def test_document_find_exact_and_first(spark, small_dir):
    docs = read_table(spark, small_dir, "applicant_docs")
    rows = docs.collect()
    # A condition built from a real document must find it; a padded status must not.
    target = next(r for r in rows if r["contact"] is not None and r["contact"]["city"] is not None)
    cond = {"status": target["status"], "contact.city": target["contact"]["city"]}
    found = D.document_find(docs, cond).collect()
    assert target["_id"] in {r["_id"] for r in found}
    expected = sorted(r["_id"] for r in rows if r["status"] == target["status"] and r["contact"] is not None
                      and r["contact"]["city"] == target["contact"]["city"])
    assert sorted(r["_id"] for r in found) == expected
    first = D.document_find(docs, cond, one=True).collect()
    assert [r["_id"] for r in first] == expected[:1]
    assert D.document_find(docs, {"status": target["status"] + " "}).count() == \
        sum(1 for r in rows if r["status"] == target["status"] + " ")


def test_document_apply_keeps_old_version(spark, small_dir, tmp_path):
    out = str(tmp_path / "snapshots")
    new = io_jobs.document_apply_changes(spark, small_dir, output=out)
    from lendscope.sources import exports as E

    old = E.read_table(spark, out, as_of=0)
    assert old.count() == read_table(spark, small_dir, "applicant_docs").count()
    assert new.count() == E.read_table(spark, out).count()


@pytest.mark.parametrize("block", [3, 10_000])
def test_audit_matches_changes_one_at_a_time(spark, block):
    draw = random.Random(4)
    ids = ["a", "A", "a ", "b", "c", "", None]
    changes = [(i, "hot" if draw.random() < 0.5 else draw.choice(ids), draw.choice(("insert", "set", "delete", "Set"))) for i in range(400)]
    present, want = {"a", "b", "hot"}, {}
    for number, name, op in changes:
        if not name:
            want[number] = "blank_id"
        elif op == "Set":
            want[number] = "unknown_op"
        elif (op == "insert") == (name in present):
            want[number] = "exists" if op == "insert" else "missing"
        else:
            want[number] = "applied"
            (present.add if op == "insert" else present.discard if op == "delete" else str)(name)
    snapshot = spark.createDataFrame([("a",), ("b",), ("hot",)], "_id string")
    got = D.audit_changes(snapshot, spark.createDataFrame(changes, "change_id bigint, _id string, op string"), block).collect()
    assert {r["change_id"]: r["outcome"] for r in got} == want and len(got) == len(changes)
