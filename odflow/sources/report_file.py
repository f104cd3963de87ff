"""Single-file text report sink.

A report is written as exactly one uncompressed, headerless text file
(``results.txt`` by default) inside an output folder, replacing the file a
previous run left there. Spark writes the lines from one task into a staging
folder that this call creates; the part file is then renamed over the target
with the Hadoop ``FileContext`` API, and the staging folder is removed.

The report is collected into one partition with ``repartition(1)`` rather than
``coalesce(1)``: the shuffle keeps the upstream aggregation and maths spread
over all tasks, and only the finished lines (one per station pair, bounded by
the number of stations squared) meet in the writing task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

REPORT_FILE_NAME = "results.txt"


def write_single_text_file(lines: DataFrame, output_dir: str, file_name: str = REPORT_FILE_NAME) -> str:
    """Write the one string column of ``lines`` as ``output_dir/file_name``.

    Returns the full path of the written file. An empty input still writes an
    empty file. Removes only what this call created: its staging folder and
    the checksum file that moved with the report. Needs a classic (JVM-backed)
    Spark session for the rename.
    """
    spark = lines.sparkSession
    jvm = getattr(spark, "_jvm", None)
    if jvm is None:
        raise RuntimeError("the single-file report sink needs a classic Spark session (it renames through Hadoop)")
    conf = spark._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path
    out = hpath(output_dir)
    fs = out.getFileSystem(conf)
    fs.mkdirs(out)
    staging = hpath(out, f"_staging-{uuid.uuid4().hex}")
    target = hpath(out, file_name)

    # One task writes one file, whatever limit the session sets on records per file.
    one_file = lines.repartition(1).write.option("compression", "none").option("maxRecordsPerFile", "0")
    one_file.text(staging.toString())

    parts = [s.getPath() for s in fs.listStatus(staging) if s.getPath().getName().startswith("part-")]
    if len(parts) > 1:
        raise RuntimeError(f"expected one report file in {staging}, found {len(parts)}")
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(out.toUri(), conf)
    rename_opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    rename_opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    if parts:
        context.rename(parts[0], target, rename_opts)
    else:
        empty = hpath(staging, "empty.txt")
        fs.create(empty, True).close()
        context.rename(empty, target, rename_opts)
    fs.delete(staging, True)
    # File systems that keep checksums beside each file (the local one) move
    # the part file's checksum along with it; drop it so the folder holds the
    # report alone.
    checksum = hpath(out, f".{file_name}.crc")
    if fs.exists(checksum):
        fs.delete(checksum, False)
    return target.toString()
