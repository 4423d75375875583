"""Document changes from a stream that stops and starts again."""

from __future__ import annotations

import pytest

from lendscope.sources.documents import apply_changes
from lendscope.sources.tables import SCHEMAS
from lendscope.streaming import jobs


@pytest.mark.parametrize("stop_at", ["changes", "snapshots", "after snapshots"])
def test_a_replayed_batch_is_applied_once(spark, tmp_path, monkeypatch, stop_at):
    # Made-up documents: a set before its insert has no effect, unless the batch is applied twice.
    docs = spark.createDataFrame([("a", 1, "old", None, None, None)], SCHEMAS["applicant_docs"])
    batches = [[(1, "b", "set", None, None, "late", None, None), (2, "b", "insert", None, 2, "new", None, None)],
               [(4, "a", "delete", None, None, None, None, None), (5, "b", "set", None, None, "seen", None, None)],
               [(3, "a", "set", None, None, "out of order", None, None), (6, "a", "insert", None, 3, "again", None, None)]]
    docs.write.parquet(str(tmp_path / "docs"))
    arguments = (spark, str(tmp_path / "docs"), str(tmp_path / "arriving"), str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    write = jobs.write_batch

    def stopped(df, root, batch_id):
        if stop_at.startswith("after"):
            write(df, root, batch_id)
        if root.endswith(stop_at.split()[-1]):
            raise RuntimeError("stopped")
        write(df, root, batch_id)

    every = []
    for rows in batches:
        every += rows
        changes = spark.createDataFrame(rows, SCHEMAS["doc_changes"])
        changes.coalesce(1).write.mode("append").parquet(str(tmp_path / "arriving"))
        with monkeypatch.context() as patch:
            patch.setattr(jobs, "write_batch", stopped)
            with pytest.raises(Exception, match="stopped"):
                jobs.stream_document_changes(*arguments)
        got = jobs.stream_document_changes(*arguments)
        want = apply_changes(docs, spark.createDataFrame(every, SCHEMAS["doc_changes"]))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
