"""Applicant documents: field-equality search and batched change application.

Documents are rows keyed by ``_id`` with nested fields.  A change batch of
inserts, field sets and deletes is applied with grouped aggregates rather
than a per-document loop: for every ``_id`` the outcome of its changes in
``change_id`` order is decided by a few order statistics (the last delete,
the first insert after it, the last non-null value each set wrote after
that), each a map-side-combinable aggregate.  A document receiving a large
share of the changes is therefore still combined in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIELDS = ["status", "tags", "contact"]


def document_find(docs: DataFrame, condition: Mapping[str, object], one: bool = False) -> DataFrame:
    """Documents whose fields (dotted paths allowed) all exist and equal the given values exactly."""
    cond = F.lit(True)
    for path, value in condition.items():
        col = F.col(path)
        cond = cond & col.isNotNull() & (col == F.lit(value))
    out = docs.filter(cond).select("_id", "uid", "status", F.col("contact.city").alias("city"))
    if one:
        out = out.orderBy("_id").limit(1)
    return out


def apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a batch of document changes in ``change_id`` order and return the new snapshot.

    * insert adds a document with the change's fields (``updated_at`` = its
      ``changed_at``) unless the ``_id`` exists at that point;
    * set replaces each non-null field of an existing document and stamps
      ``updated_at``; a set on a missing ``_id`` does nothing;
    * delete removes the document;
    * a change with a null or empty ``_id`` does nothing.
    """
    ch = changes.filter(F.col("_id").isNotNull() & (F.col("_id") != ""))
    is_ins, is_del, is_set = (F.col("op") == "insert"), (F.col("op") == "delete"), (F.col("op") == "set")

    # 1. last delete per document
    last_del = ch.groupBy("_id").agg(F.max(F.when(is_del, F.col("change_id"))).alias("d"))
    ch1 = ch.join(last_del, "_id")
    # 2. first insert after the last delete, with its fields
    after_del = F.col("change_id") > F.coalesce(F.col("d"), F.lit(-(2 ** 62)))
    ins_key = F.when(is_ins & after_del, F.col("change_id"))
    first_ins = ch1.groupBy("_id").agg(
        F.first("d").alias("d"),
        F.min(ins_key).alias("i"),
        F.min_by(F.struct("uid", "status", "tags", "contact", "changed_at"), ins_key).alias("ins"))
    base = snapshot.select("_id", F.struct("uid", "status", "tags", "contact", "updated_at").alias("snap"))
    state = first_ins.join(base, "_id", "left")
    # Where the surviving incarnation starts: the snapshot (never deleted) or the first insert after the delete.
    start = F.when(F.col("d").isNull() & F.col("snap").isNotNull(), F.lit(-(2 ** 62))).otherwise(F.col("i"))
    state = state.withColumn("start", start)
    # 3. effective sets: after the start of the surviving incarnation
    ch2 = ch.filter(is_set).join(state.select("_id", "start"), "_id")
    eff = F.col("change_id") > F.col("start")
    sets = ch2.filter(eff).groupBy("_id").agg(
        *[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("change_id"))).alias(f"set_{f}") for f in FIELDS],
        F.max_by(F.col("changed_at"), F.col("change_id")).alias("set_at"))
    final = state.filter(F.col("start").isNotNull()).join(sets, "_id", "left")
    from_snap = F.col("d").isNull() & F.col("snap").isNotNull()

    def pick(field: str, snap_field: str, ins_field: str):
        base_val = F.when(from_snap, F.col(f"snap.{snap_field}")).otherwise(F.col(f"ins.{ins_field}"))
        return base_val if field == "uid" else F.coalesce(F.col(f"set_{field}"), base_val)

    changed = final.select(
        "_id", pick("uid", "uid", "uid").alias("uid"), pick("status", "status", "status").alias("status"),
        pick("tags", "tags", "tags").alias("tags"), pick("contact", "contact", "contact").alias("contact"),
        F.coalesce(F.col("set_at"), F.when(from_snap, F.col("snap.updated_at"))
                   .otherwise(F.col("ins.changed_at"))).alias("updated_at"))
    untouched = snapshot.join(ch.select("_id").distinct(), "_id", "left_anti")
    return untouched.select("_id", "uid", "status", "tags", "contact", "updated_at").unionByName(changed)


def audit_changes(snapshot: DataFrame, changes: DataFrame, block: int = 10_000) -> DataFrame:
    """``change_id``, ``_id``, ``op`` and ``outcome`` of each change, taken one at a time in ``change_id`` order.

    The outcome is 'applied', or why the change has no effect: 'blank_id' (null or empty), 'unknown_op',
    'exists' (an insert of a document present at that moment) or 'missing' (a set or delete of one that is
    absent). A document is present after any insert and absent after any delete, so the last of them before a
    change tells, or else the ``snapshot``. It is looked up among ``block`` numbers of changes at a time:
    a document with very many changes is spread over many tasks.
    """
    state = F.when(F.col("op") == "insert", F.lit(True)).when(F.col("op") == "delete", F.lit(False))
    rows = changes.select("change_id", "_id", "op", state.alias("leaves"), F.floor(F.col("change_id") / block).alias("block"))
    known = rows.where(F.col("_id").isNotNull() & (F.col("_id") != ""))

    earlier = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    ends = known.groupBy("_id", "block").agg(F.max_by("leaves", F.when(F.col("leaves").isNotNull(), F.col("change_id"))).alias("leaves"))
    stored = snapshot.select("_id").distinct().withColumn("stored", F.lit(True))
    starts = ends.join(stored, "_id", "left").select("_id", "block", F.coalesce(
        F.last("leaves", ignorenulls=True).over(earlier("_id", "block")), "stored", F.lit(False)).alias("start"))
    present = F.coalesce(F.last("leaves", ignorenulls=True).over(earlier("_id", "block", "change_id")), "start")
    outcome = (F.when(~F.coalesce(F.col("op").isin("insert", "set", "delete"), F.lit(False)), "unknown_op")
               .when((F.col("op") == "insert") & F.col("present"), "exists")
               .when((F.col("op") != "insert") & ~F.col("present"), "missing").otherwise("applied"))
    judged = known.join(starts, ["_id", "block"]).withColumn("present", present).withColumn("outcome", outcome)
    blank = rows.where(F.col("_id").isNull() | (F.col("_id") == "")).withColumn("outcome", F.lit("blank_id"))
    columns = ["change_id", "_id", "op", "outcome"]
    return judged.select(columns).unionByName(blank.select(columns))
