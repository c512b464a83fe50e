"""Tables that grow by batches, each of which counts exactly once.

A table is a folder. Every batch writes its rows to a new folder
``rows/unit=<id>`` and then appears in one step, as a small file in ``commits``
that names the unit. Readers see the rows of committed units only. A batch that
is processed again after a failure either finds its commit and writes nothing, or
writes a new unit whose predecessor never appeared.

A commit may also replace earlier units: ``compact`` merges small files this way,
and a reader sees either all old files or all new ones. Replaced folders stay, for
readers that began before; ``replaced_units`` lists them for removal.

The layout is the same for every job, so any of them can continue a table that
another one began.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

COMMIT = "unit string, replaces array<string>"
UNIT = "unit"

#: Files are merged up to this size, and left alone from a quarter of it on.
FILE_BYTES = 128 << 20


class RowsChanged(RuntimeError):
    """Merged files don't hold the rows that they were made from."""


def _file(spark: SparkSession, path: str):
    """A path and the file system that it lies in."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_committed(spark: SparkSession, path: str, key: str) -> bool:
    """Whether the batch ``key`` of the table at ``path`` is there."""
    target, fs = _file(spark, f"{path}/commits/{key}")
    return fs.exists(target)


def commit(spark: SparkSession, path: str, key: str, unit: str, replaces: Iterable[str] = ()) -> None:
    """Let a written unit appear, in place of the units that it replaces."""
    target, fs = _file(spark, f"{path}/commits/{key}")
    hidden, _ = _file(spark, f"{path}/commits/_{uuid.uuid4().hex}")
    out = fs.create(hidden, False)
    out.write(bytearray(json.dumps({"unit": unit, "replaces": list(replaces)}).encode()))
    out.close()
    if not fs.rename(hidden, target):
        raise FileExistsError(f"batch {key} was committed by another writer")


def write_unit(rows: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write rows that nobody sees yet; return the unit to commit."""
    unit = f"u{uuid.uuid4().hex}"
    w = rows.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{path}/rows/{UNIT}={unit}")
    return unit


def append_batch(rows: DataFrame, path: str, key: str, partition_by: list[str] | None = None) -> None:
    """Append ``rows`` as the batch ``key``, unless that batch is there already."""
    spark = rows.sparkSession
    if is_committed(spark, path, key):
        return
    if partition_by:
        # few files for each partition; a very large one is still split over tasks
        rows = rows.hint("rebalance", *partition_by)
    commit(spark, path, key, write_unit(rows, path, partition_by))


def _commits(spark: SparkSession, path: str) -> list:
    target, fs = _file(spark, f"{path}/commits")
    return spark.read.schema(COMMIT).json(f"{path}/commits").collect() if fs.exists(target) else []


def unit_of(spark: SparkSession, path: str, key: str) -> str:
    """The unit that the batch ``key`` was written as."""
    return spark.read.schema(COMMIT).json(f"{path}/commits/{key}").first().unit


def replaced_units(spark: SparkSession, path: str) -> list[str]:
    """Units whose rows lie in merged files by now."""
    return sorted({unit for c in _commits(spark, path) for unit in c.replaces or ()})


def live_units(spark: SparkSession, path: str) -> list[str]:
    """The units that make up the table at this moment."""
    commits = _commits(spark, path)
    gone = {unit for c in commits for unit in c.replaces or ()}
    return sorted({c.unit for c in commits} - gone)


def read_batches(
    spark: SparkSession, path: str, schema: T.StructType, units: Iterable[str] | None = None
) -> DataFrame:
    """The rows of a table, or of some of its ``units``.

    The result stays the same however the table grows or is merged meanwhile.
    """
    units = live_units(spark, path) if units is None else list(units)
    if not units:
        return spark.createDataFrame([], schema)
    full = T.StructType([*schema.fields, T.StructField(UNIT, T.StringType())])
    return spark.read.schema(full).parquet(f"{path}/rows").where(F.col(UNIT).isin(units)).select(*schema.names)


def name_table(spark: SparkSession, path: str, schema: T.StructType, name: str) -> None:
    """Let ``spark.table(name)`` read the table as it is now.

    The name is a view in the session's catalog, replaced in one step. Call this
    after batches were added or merged.
    """
    units = live_units(spark, path)
    if not read_batches(spark, path, schema, units).isEmpty():
        columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema)
        live = ", ".join(f"'{unit}'" for unit in units)
        query = f"SELECT {columns} FROM parquet.`{path}/rows` WHERE {UNIT} IN ({live})"
    else:
        columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema)
        query = f"SELECT {columns} WHERE false"
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


# ---------------------------------------------------------------- streams


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The identity of a stream, which its checkpoint keeps over restarts."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def run_without_output(batch: DataFrame) -> None:
    """Run a repeated micro-batch whose rows are stored already: the stream's state needs it."""
    batch.write.format("noop").mode("overwrite").save()


def append_batches(
    df: DataFrame,
    path: str,
    checkpoint: str,
    job: Callable[[DataFrame, str], DataFrame] = lambda batch, key: batch,
    partition_by: list[str] | None = None,
) -> DataStreamWriter:
    """Append what the batch job ``job`` makes of every micro-batch of a stream.

    The job gets the batch and its key, which is unique and the same when the batch
    is repeated. It may use any joins and aggregates.
    """

    def write(batch: DataFrame, number: int) -> None:
        key = f"{stream_id(batch.sparkSession, checkpoint)}-{number}"
        if is_committed(batch.sparkSession, path, key):
            run_without_output(batch)
        else:
            append_batch(job(batch, key), path, key, partition_by)

    return df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)


def stream_batches(
    spark: SparkSession, path: str, schema: T.StructType, batches_per_trigger: int | None = None
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Follow a table as it grows: a stream of its commits, and a reader of their rows.

    Give the reader to the job that handles each micro-batch, as in
    ``append_batches(commits, out, checkpoint, lambda c, key: job(rows_of(c)))``. Merged
    files bring no new rows and are passed over.
    """
    target, fs = _file(spark, f"{path}/commits")
    fs.mkdirs(target)
    reader = spark.readStream.schema(COMMIT)
    if batches_per_trigger:
        reader = reader.option("maxFilesPerTrigger", batches_per_trigger)

    def rows_of(commits: DataFrame) -> DataFrame:
        new = [c.unit for c in commits.collect() if not c.replaces]
        return read_batches(spark, path, schema, new)

    return reader.json(f"{path}/commits"), rows_of


# ---------------------------------------------------------------- compaction


def files_of(rows: DataFrame, by: list[str]) -> DataFrame:
    """``by``, file, bytes and rows of every data file that ``rows`` reads."""
    return rows.groupBy(*by, F.col("_metadata.file_path").alias("file")).agg(
        F.max("_metadata.file_size").alias("n_bytes"), F.count(F.lit(1)).alias("n_rows")
    )


def _content(rows: DataFrame, by: list[str]) -> dict[tuple, tuple]:
    """Number of rows and a sum over all their values, for each partition."""
    value = F.xxhash64(F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})).cast("decimal(38,0)")
    sums = rows.groupBy(*by).agg(F.count(F.lit(1)), F.sum(value)).collect()
    return {tuple(r)[: len(by)]: tuple(r)[len(by) :] for r in sums}


def compact(
    spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str], file_bytes: int = FILE_BYTES
) -> bool:
    """Merge small files, so that each partition has few; tell whether anything changed.

    Units with nothing but large files stay as they are. The others are written
    anew, with files of about ``file_bytes``, compared with what they were made from,
    and replaced in one step. Rows that are appended meanwhile aren't touched.
    Partition columns come as a handful of values, whose sizes the driver holds.
    """
    units = live_units(spark, path)
    if not units:
        return False
    full = T.StructType([*schema.fields, T.StructField(UNIT, T.StringType())])
    every = spark.read.schema(full).parquet(f"{path}/rows").where(F.col(UNIT).isin(units))
    files = files_of(every, [UNIT, *partition_by]).cache()
    small = files.where(F.col("n_bytes") < file_bytes // 4)
    crowded = files.groupBy(*partition_by).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    same = [small[c].eqNullSafe(crowded[c]) for c in partition_by]
    old = sorted(r[0] for r in small.join(crowded, same, "left_semi").select(UNIT).distinct().collect())
    sizes = files.where(F.col(UNIT).isin(old)).groupBy(*partition_by).agg(F.sum("n_bytes").alias("n")).collect()
    files.unpersist()
    if not old:
        return False
    rows = read_batches(spark, path, schema, old)
    slices = F.lit(1)
    for r in sizes:
        if r.n >= 2 * file_bytes:
            here = reduce(and_, (F.col(c).eqNullSafe(F.lit(r[c])) for c in partition_by))
            slices = F.when(here, r.n // file_bytes).otherwise(slices)
    place = F.pmod(F.xxhash64(F.to_json(F.struct(*schema.names))), slices)
    unit = write_unit(rows.repartition(*partition_by, place), path, partition_by)
    if _content(read_batches(spark, path, schema, [unit]), partition_by) != _content(rows, partition_by):
        raise RowsChanged(f"{path}: the merged files were not used")
    commit(spark, path, f"merged-{unit}", unit, old)
    return True
