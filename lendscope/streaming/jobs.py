"""Structured Streaming versions of scoring, score bands and document changes.

Each stream reads the Parquet folder of a table as it grows, keeps its
progress in a checkpoint folder (so a restart resumes without losing or
repeating output) and writes to a table.  The jobs here run the stream until
the available input is consumed (``availableNow``) and return the sink table.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.models.booster import BoostedModel
from lendscope.operators.metrics import score_bands
from lendscope.session import is_folder
from lendscope.sources import documents as D
from lendscope.sources.tables import SCHEMAS


def stream_table(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name``.

    ``path`` is either a folder that receives new files of the table, whatever
    its name, or a single ``<name>.parquet`` file inside a shared folder, in
    which case the folder is watched for files of that name only.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path.rstrip("/").endswith(".parquet") and not is_folder(spark, path):
        folder, _, file_name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def stream_scores(spark: SparkSession, source: str, model: BoostedModel, sink: str, checkpoint: str) -> DataFrame:
    """Score each arriving application with a stored model and append (uid, apply_date, y_predict)."""
    apps = stream_table(spark, source, "applications")
    scored = model.transform(apps).select("uid", "apply_date", "y_predict")
    query = scored.writeStream.format("parquet").option("path", sink) \
        .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.parquet(sink)


def stream_score_bands(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       step: float = 0.01, stop_index: int = 99) -> DataFrame:
    """Score-band counts maintained over the applications stream.

    Copies of a record share its uid, so de-duplication keeps one state entry
    per uid and drops a repeated record however late it arrives.  Counts per
    band (scores outside every band are kept as band -1 for the share of all
    positives) are updated in a state store and upserted into the sink table
    on every micro-batch.
    """
    bands = score_bands(step, stop_index)
    edges = [b[1] for b in bands] + [bands[-1][2]]
    edge_arr = F.array(*[F.lit(float(e)) for e in edges])
    apps = stream_table(spark, source, "applications").filter(F.col("score").isNotNull())
    once = apps.dropDuplicates(["uid"])
    b = F.size(F.filter(edge_arr, lambda e: e <= F.col("score"))) - 1
    tagged = once.select(F.when((b >= 0) & (b < stop_index), b).otherwise(F.lit(-1)).alias("band"),
                         F.when(F.col("label") == 1, 1).otherwise(0).alias("pos"))
    counts = tagged.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.sum("pos").alias("np"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(sink)

    query = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(upsert).trigger(availableNow=True).start()
    query.awaitTermination()
    return band_table(spark, sink, bands)


def band_table(spark: SparkSession, sink: str, bands) -> DataFrame:
    """The latest count of every band from the upserted sink, shaped like the batch score bands."""
    updates = spark.read.parquet(sink)
    latest = updates.groupBy("band").agg(F.max_by(F.struct("n", "np"), F.col("batch_id")).alias("v")) \
        .select("band", F.col("v.n").alias("n"), F.col("v.np").alias("np"))
    all_pos = latest.agg(F.sum("np")).collect()[0][0] or 0
    band_df = spark.createDataFrame([(k, label) for k, _, _, label in bands], "band int, score_arange string")
    out = F.broadcast(band_df).join(latest, "band", "left").select(
        "band", "score_arange", F.coalesce("n", F.lit(0)).cast("long").alias("cnt_total"),
        F.coalesce("np", F.lit(0)).cast("long").alias("cnt_pos"))
    out = out.withColumn("cnt_neg", F.col("cnt_total") - F.col("cnt_pos")) \
        .withColumn("pos_inner_cent", F.when(F.col("cnt_total") > 0, F.col("cnt_pos") / F.col("cnt_total"))
                    .otherwise(0.0)) \
        .withColumn("pos_cent", F.col("cnt_pos") / F.lit(all_pos) if all_pos else F.lit(0.0))
    return out.orderBy("band").drop("band")


def written_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """Number and folder of each batch under ``root`` whose write was completed."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/*/*/_SUCCESS")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    folders = [file.getPath().getParent() for file in files]
    return {int(folder.getParent().getName()): folder.toString() for folder in folders}


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write the rows of a batch under ``root``, unless a completed write of that batch is there.

    Every attempt has a folder of its own, so what a stopped one left behind is never read.
    """
    if batch_id not in written_batches(df.sparkSession, root):
        df.write.parquet(f"{root}/{batch_id}/{uuid4().hex}")


def stream_document_changes(spark: SparkSession, snapshot_path: str, changes_source: str, table: str,
                            checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Merge document changes arriving on a stream into a snapshot table.

    Every micro-batch is kept under ``table``/changes and applied in ``change_id``
    order to the snapshot that the batch before it left under ``table``/snapshots.
    A snapshot bears the number of its batch, so a batch that is replayed after a
    stop, wherever that was, starts from the same rows and is applied once.  A
    batch holding changes older than ones already applied (out of order
    across batches) is merged by re-applying all changes so far to the
    starting snapshot, so the result always equals applying every change in
    ``change_id`` order.
    """
    schema = SCHEMAS["applicant_docs"]
    base = spark.read.parquet(snapshot_path).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    log, snapshots = f"{table}/changes", f"{table}/snapshots"

    def latest(before: float) -> DataFrame:
        done = {n: path for n, path in written_batches(spark, snapshots).items() if n < before}
        return spark.read.schema(schema).parquet(done[max(done)]) if done else base

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id in written_batches(spark, snapshots):
            return
        write_batch(batch, log, batch_id)
        kept = written_batches(spark, log)
        read = spark.read.schema(SCHEMAS["doc_changes"]).parquet
        own, earlier = read(kept[batch_id]), [path for n, path in kept.items() if n < batch_id]
        first = own.agg(F.min("change_id")).first()[0]
        last = read(*earlier).agg(F.max("change_id")).first()[0] if earlier else None
        late = first is not None and last is not None and first < last
        new = D.apply_changes(base, read(*earlier, kept[batch_id])) if late else D.apply_changes(latest(batch_id), own)
        write_batch(new.select(schema.fieldNames()), snapshots, batch_id)

    changes = stream_table(spark, changes_source, "doc_changes", max_files)
    query = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge) \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    return latest(float("inf"))
