"""Pair counts and pair distances kept current while hires keep arriving.

Hires and export lines are read as a file stream from the folder where new
files land, with a fixed schema and ``maxFilesPerTrigger`` to bound each
micro-batch. Restarts resume from the checkpoint folder, which records the
files already consumed and the running state, so no row is lost or counted
twice.

Running counts per pair are Spark streaming state (``groupBy(...).count()``,
update mode, no watermark, so rows arriving weeks late still count). Each
micro-batch emits the new totals of the pairs it touched; ``foreachBatch``
appends them, tagged with the batch id, to a result table. The current value
of a pair is its row from the highest batch id. A batch replayed after a crash
appends the same totals under the same batch id, which changes nothing, so the
sink is idempotent without deleting anything.

Export lines have no per-pair state to keep beyond a sum, so each micro-batch
appends its own per-pair counts and its rejected lines; replays are removed
when reading, by (batch id, pair) for counts and by line id for rejects.

A result table grows by the pairs touched in each micro-batch. ``snapshot_totals``
writes the current value of every pair into a new folder (the counting streams
can do it every n micro-batches), and ``latest_totals`` then starts from the
newest complete snapshot, so reading stays bounded however long a stream runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from odflow.operators import exports, pairs, rides, stations
from odflow.plans import reports

START, END = pairs.START, pairs.END


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A file stream over ``folder`` (files matching ``file_glob``) with ``schema``.

    Files count whatever their age: by default Spark skips files older than the
    newest one by more than a week, which would lose late deliveries.
    """
    reader = spark.readStream.format(fmt).schema(schema).option("maxFileAge", "36500d").options(**(options or {}))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def read_table_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """A file stream over a Parquet table: the part files of a folder, or one file."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    if hpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory():
        return read_file_stream(spark, path, schema)
    return read_file_stream(spark, hpath.getParent().toString(), schema, hpath.getName())


def _refuse_old_results(spark: SparkSession, checkpoint_dir: str, *result_dirs: str | None) -> None:
    """Raise if a stream that starts anew would write into results of an earlier one.

    Batch ids start again at 0 with a new checkpoint, so older totals would win.
    """
    if _exists(spark, f"{checkpoint_dir.rstrip('/')}/offsets"):
        return
    for folder in filter(None, result_dirs):
        if _exists(spark, folder):
            raise ValueError(f"{folder} holds results of another checkpoint; name a new folder or the old checkpoint")


def _with_trigger(writer, trigger: dict | None):
    """Apply a trigger; by default process what has landed, then stop."""
    return writer.trigger(**(trigger or {"availableNow": True}))


def _start(writer, spark: SparkSession, state_partitions: int | None) -> StreamingQuery:
    """Start the query, with ``state_partitions`` state stores if given.

    A stateful query fixes its number of state partitions, from
    ``spark.sql.shuffle.partitions``, on its first start and keeps it in the
    checkpoint; the session setting is only changed while the query starts.
    """
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def _append_totals(table_dir: str, value_cols: list[str], snapshots: tuple[str, int] | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(table_dir)
        _maybe_snapshot(batch.sparkSession, table_dir, value_cols, snapshots, batch_id)

    return write


def _maybe_snapshot(spark, table_dir, value_cols, snapshots, batch_id) -> None:
    """Snapshot the result table after every ``every``-th micro-batch."""
    if snapshots is not None:
        root, every = snapshots
        if (batch_id + 1) % every == 0:
            snapshot_totals(spark, table_dir, value_cols, root)


def start_pair_counts(
    hires_stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
    snapshots: tuple[str, int] | None = None,
) -> StreamingQuery:
    """Keep ride counts per directed pair (same-station rides included) current.

    ``trigger`` takes the keyword of ``DataStreamWriter.trigger``, for example
    ``{"processingTime": "1 minute"}``; by default the query processes the
    files that have landed and stops. ``snapshots=(folder, n)`` writes a
    snapshot of the result table into ``folder`` after every n-th micro-batch.
    """
    _refuse_old_results(hires_stream.sparkSession, checkpoint_dir, table_dir, snapshots and snapshots[0])
    counts = pairs.count_pairs(rides.valid_rides(hires_stream))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_append_totals(table_dir, ["ride_count"], snapshots))
    )
    return _start(_with_trigger(writer, trigger), hires_stream.sparkSession, state_partitions)


def start_pair_distances(
    hires_stream: DataFrame,
    station_rows: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
    snapshots: tuple[str, int] | None = None,
) -> StreamingQuery:
    """Keep rides and total km per pair of different located stations current.

    The station table is static. Each micro-batch measures only the pairs whose
    count changed, against the one-row-per-id station lookup.
    """
    _refuse_old_results(hires_stream.sparkSession, checkpoint_dir, table_dir, snapshots and snapshots[0])
    counts = pairs.count_pairs(rides.valid_rides_non_loop(hires_stream))
    lookup = stations.station_lookup(station_rows)

    def write(batch: DataFrame, batch_id: int) -> None:
        measured = reports.pair_distances_from_lookup(batch, lookup)
        measured.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(table_dir)
        _maybe_snapshot(batch.sparkSession, table_dir, ["ride_count", "total_distance"], snapshots, batch_id)

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write)
    )
    return _start(_with_trigger(writer, trigger), hires_stream.sparkSession, state_partitions)


def start_export_pair_counts(
    lines_stream: DataFrame,
    counts_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    snapshots: tuple[str, int] | None = None,
) -> StreamingQuery:
    """Count rides per pair from landing export lines; quarantine the rest.

    ``snapshots=(folder, n)`` snapshots the summed counts after every n-th
    micro-batch.
    """
    _refuse_old_results(lines_stream.sparkSession, checkpoint_dir, counts_dir, quarantine_dir, snapshots and snapshots[0])

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = exports.classify_export_lines(batch).persist()
        try:
            tag = F.lit(batch_id).cast("bigint").alias("batch_id")
            (
                classified.where(F.col("reason").isNotNull())
                .select("line_id", "reason", tag)
                .write.mode("append").parquet(quarantine_dir)
            )
            (
                pairs.count_pairs(classified.where(F.col("reason").isNull()).select(START, END))
                .select(START, END, "ride_count", tag)
                .write.mode("append").parquet(counts_dir)
            )
        finally:
            classified.unpersist()
        if snapshots is not None and (batch_id + 1) % snapshots[1] == 0:
            snapshot_batch_counts(batch.sparkSession, counts_dir, snapshots[0])

    writer = lines_stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return _with_trigger(writer, trigger).start()


# Types of the value columns kept in result tables.
_VALUE_TYPES = {"ride_count": "bigint", "total_distance": "double", "reason": "string"}


def _exists(spark: SparkSession, path: str) -> bool:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def _read_results(spark: SparkSession, table_dir: str, key_cols: list[str], value_cols: list[str]) -> DataFrame:
    """A result table, or an empty one with its columns when no batch has written yet."""
    if _exists(spark, table_dir):
        return spark.read.parquet(table_dir)
    ddl = ", ".join(
        [f"{k} bigint" for k in key_cols] + [f"{v} {_VALUE_TYPES[v]}" for v in value_cols] + ["batch_id bigint"]
    )
    return spark.createDataFrame([], ddl)


def _newest_snapshot(spark: SparkSession, snapshot_root: str | None) -> tuple[int, str] | None:
    """(highest batch id covered, folder) of the newest complete snapshot, if any."""
    if not snapshot_root:
        return None
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(snapshot_root)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    covered = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            covered.setdefault(int(name[len("upto="):].split(".")[0]), status.getPath().toString())
    if not covered:
        return None
    newest = max(covered)
    return newest, covered[newest]


def _latest_rows(rows: DataFrame, value_cols: list[str]) -> DataFrame:
    latest = F.max_by(F.struct(*[F.col(c) for c in value_cols + ["batch_id"]]), F.col("batch_id")).alias("v")
    return rows.groupBy(START, END).agg(latest).select(START, END, *[f"v.{c}" for c in value_cols + ["batch_id"]])


def latest_totals(
    spark: SparkSession, table_dir: str, value_cols: list[str], snapshot_root: str | None = None
) -> DataFrame:
    """Current value of each pair in a table of per-batch totals.

    With ``snapshot_root``, reading starts from the newest snapshot written by
    ``snapshot_totals`` and only adds the batches that came after it.
    """
    rows = _read_results(spark, table_dir, [START, END], value_cols)
    newest = _newest_snapshot(spark, snapshot_root)
    if newest is not None:
        upto, folder = newest
        base = spark.read.parquet(folder)
        rows = base.unionByName(rows.where(F.col("batch_id") > F.lit(upto)).select(*base.columns))
    return _latest_rows(rows, value_cols).select(START, END, *value_cols)


def snapshot_totals(
    spark: SparkSession, table_dir: str, value_cols: list[str], snapshot_root: str
) -> str | None:
    """Write the current value of every pair, as of the newest batch, to a new folder.

    The folder is ``snapshot_root/upto=<batch id>.<unique suffix>``; nothing
    is removed, a snapshot that is already complete for that batch is reused,
    and one left incomplete by a crash is ignored. Returns the folder (None
    for an empty table). Taken from time to time, it keeps ``latest_totals``
    reading a bounded number of rows however long the stream has run.
    """
    rows = _read_results(spark, table_dir, [START, END], value_cols)
    upto = rows.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    previous = _newest_snapshot(spark, snapshot_root)
    if previous is not None and previous[0] == upto:
        return previous[1]
    if previous is not None:
        base = spark.read.parquet(previous[1])
        rows = base.unionByName(
            rows.where((F.col("batch_id") > F.lit(previous[0])) & (F.col("batch_id") <= F.lit(upto)))
            .select(*base.columns)
        )
    else:
        rows = rows.where(F.col("batch_id") <= F.lit(upto))
    path = f"{snapshot_root}/upto={upto}.{uuid.uuid4().hex[:12]}"
    _latest_rows(rows, value_cols).write.parquet(path)
    return path


def _deduplicated_batches(spark: SparkSession, counts_dir: str) -> DataFrame:
    return _read_results(spark, counts_dir, [START, END], ["ride_count"]).dropDuplicates(["batch_id", START, END])


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy(START, END).agg(F.sum("ride_count").alias("ride_count"))


def summed_batch_counts(spark: SparkSession, counts_dir: str, snapshot_root: str | None = None) -> DataFrame:
    """Ride count per pair from per-batch counts, ignoring replayed batches.

    With ``snapshot_root``, reading starts from the newest complete snapshot
    written by ``snapshot_batch_counts`` and adds only the later batches.
    """
    rows = _deduplicated_batches(spark, counts_dir).select(START, END, "ride_count", "batch_id")
    newest = _newest_snapshot(spark, snapshot_root)
    if newest is not None:
        upto, folder = newest
        base = spark.read.parquet(folder).select(START, END, "ride_count")
        rows = base.unionByName(rows.where(F.col("batch_id") > F.lit(upto)).select(START, END, "ride_count"))
    return _summed(rows.select(START, END, "ride_count"))


def snapshot_batch_counts(spark: SparkSession, counts_dir: str, snapshot_root: str) -> str | None:
    """Write the summed counts up to the newest batch into a new snapshot folder.

    Same folder naming and reuse rules as ``snapshot_totals``.
    """
    rows = _deduplicated_batches(spark, counts_dir)
    upto = rows.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    previous = _newest_snapshot(spark, snapshot_root)
    if previous is not None and previous[0] == upto:
        return previous[1]
    current = rows.where(F.col("batch_id") <= F.lit(upto))
    if previous is not None:
        base = spark.read.parquet(previous[1]).select(START, END, "ride_count")
        current = base.unionByName(
            current.where(F.col("batch_id") > F.lit(previous[0])).select(START, END, "ride_count")
        )
    path = f"{snapshot_root}/upto={upto}.{uuid.uuid4().hex[:12]}"
    _summed(current.select(START, END, "ride_count")).write.parquet(path)
    return path


def quarantined_lines(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Rejected export lines with their reason, one row per line id."""
    table = _read_results(spark, quarantine_dir, ["line_id"], ["reason"])
    return table.dropDuplicates(["line_id"]).select("line_id", "reason")

