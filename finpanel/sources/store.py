"""Stored tables: keyed replacement and upsert on plain Parquet folders.

Plain Parquet has no row-level delete and a folder cannot be overwritten while
it is being read.  Tables that receive per-company replacements are therefore
partitioned by a hash bucket of ``company_id``.  A load

1. reads only the buckets its batch touches (partition pruning),
2. merges the batch into them and writes the result to a staging folder,
3. overwrites exactly those buckets from the staging folder (dynamic
   partition overwrite), leaving every other bucket untouched,
4. removes the staging folder it created.

Applying the same batch twice gives the same table.  The staging copy is
complete before the table is touched; if a job stops in step 3, the next write
to the table first brings in the buckets from the copy that was left.

A batch rewrites the buckets of its companies, so buckets must stay small: when
they hold more than ``BUCKET_BYTES`` on average, the next load first writes the
table anew with twice as many.  A bucket's number tells how many there are.

Files carry their bucket's number as those of Spark's bucketed tables do, so tables
with equally many buckets join by company without a shuffle (``read_joinable``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finpanel.session import materialize

BUCKET = "bucket"
#: Buckets of a new table, and the average size at which their number is doubled.
DEFAULT_BUCKETS = 64
BUCKET_BYTES = 128 << 20
#: What every stored table is dealt by, and the most buckets that file names tell apart.
KEY = "company_id"
MOST_NAMED = 1 << 16
#: Ends the name of a staged copy that holds the whole table.
WHOLE = "_whole"


def bucket_of(key: Column | str, buckets: int = DEFAULT_BUCKETS) -> Column:
    """The bucket of a key among ``buckets``, a power of two: numbers from there up to twice as many.

    The hash is that of Spark's bucketed tables.
    """
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.hash(k), F.lit(buckets)) + buckets


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created in this run."""
    p, fs = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def read_stored(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored table; with a declared schema an empty table (no data files) reads too."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _write_buckets(rows: DataFrame, path: str, buckets: int, mode: str = "error", replaced: str = "dynamic") -> None:
    """Write rows with their ``bucket`` as files that Spark can join bucket by bucket.

    Spark writes such files for catalog tables alone, so one is there during the write.
    """
    name = f"written_{uuid.uuid4().hex}"
    (rows.write.mode(mode).option("path", path).option("partitionOverwriteMode", replaced).partitionBy(BUCKET)
     .bucketBy(min(buckets, MOST_NAMED), KEY).sortBy(KEY).saveAsTable(name))
    rows.sparkSession.sql(f"DROP TABLE {name}")


def read_joinable(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the columns of ``schema`` so that joins and windows by company need no shuffle.

    This holds between tables with equally many buckets.
    """
    buckets = bucket_count(spark, path)
    if buckets is None:
        return read_stored(spark, path, schema)
    name = f"read_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet OPTIONS (recursiveFileLookup 'true') "
              f"CLUSTERED BY ({KEY}) INTO {min(buckets, MOST_NAMED)} BUCKETS LOCATION '{location}'")
    stored = spark.table(name)
    # The frame has found its files by now; the files stay.
    spark.sql(f"DROP TABLE {name}")
    return stored


def _move_buckets(spark: SparkSession, staging: str, path: str) -> None:
    """Put staged buckets in the place of the table's; a copy of the whole table replaces all it has."""
    buckets = bucket_count(spark, staging)
    if buckets is None:
        return
    mode = "static" if staging.endswith(WHOLE) else "dynamic"
    _write_buckets(spark.read.parquet(staging), path, buckets, "overwrite", mode)


def finish_interrupted_write(spark: SparkSession, path: str) -> None:
    """Bring a staged copy that an earlier, stopped write left complete into the table.

    The copy holds whole buckets, so moving it again changes nothing if the
    stopped write had come that far.  It is marked as applied and left in place;
    an incomplete copy is ignored, as its table was not touched yet.
    """
    pattern, fs = _fs_path(spark, f"{path.rstrip('/')}_staging_*/_SUCCESS")
    for found in fs.globStatus(pattern) or []:
        staging = found.getPath().getParent().toString()
        applied, _ = _fs_path(spark, f"{staging}/_APPLIED")
        if not fs.exists(applied):
            _move_buckets(spark, staging, path)
            fs.createNewFile(applied)


def overwrite_buckets(spark: SparkSession, merged: DataFrame, path: str, whole: bool = False) -> None:
    """Replace the buckets of the table that ``merged`` has rows in, or all, through a staged copy."""
    staging = f"{path.rstrip('/')}_staging_{uuid.uuid4().hex[:12]}{WHOLE if whole else ''}"
    merged.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(staging)
    _move_buckets(spark, staging, path)
    remove_own_folder(spark, staging)


def bucket_count(spark: SparkSession, path: str) -> int | None:
    """How many buckets the stored table is dealt into, as its buckets' numbers tell; None for no table or an empty one."""
    pattern, fs = _fs_path(spark, f"{path.rstrip('/')}/{BUCKET}=*")
    found = fs.globStatus(pattern)
    return 1 << int(found[0].getPath().getName().partition("=")[2]).bit_length() - 1 if found else None


def deal_anew(spark: SparkSession, path: str, buckets: int) -> None:
    """Write the whole table with another number of buckets, unless it has that number already."""
    if bucket_count(spark, path) not in (None, buckets):
        stored = spark.read.parquet(path).withColumn(BUCKET, bucket_of(KEY, buckets))
        overwrite_buckets(spark, stored, path, whole=True)


def prepare_load(spark: SparkSession, path: str, buckets: int) -> int:
    """Finish a stopped write, double the buckets of a table that has outgrown them, and return their number."""
    finish_interrupted_write(spark, path)
    stored = bucket_count(spark, path)
    if stored is None:
        return buckets
    folder, fs = _fs_path(spark, path)
    wanted, size = stored, fs.getContentSummary(folder).getLength()
    while size > wanted * BUCKET_BYTES:
        wanted *= 2
    deal_anew(spark, path, wanted)
    return wanted


def _empty_buckets(spark: SparkSession, path: str, buckets: list[int], schema: T.StructType) -> None:
    """Overwrite buckets that lost their last row, which a dynamic overwrite would leave as they were."""
    nothing = spark.createDataFrame([], T.StructType([f for f in schema if f.name != BUCKET]))
    for bucket in buckets:
        nothing.write.mode("overwrite").parquet(f"{path}/{BUCKET}={bucket}")


def replace_companies(spark: SparkSession, path: str, batch: DataFrame,
                      buckets: int = DEFAULT_BUCKETS, companies: DataFrame | None = None) -> None:
    """Replace every stored row of each company in ``batch`` with the batch rows.

    ``path`` is a table partitioned by ``bucket``; it is created from the
    batch's schema when absent.  Other companies' rows stay as they are.
    ``companies`` names the companies to replace where some may have no row in
    the batch: those lose theirs.  It must then name every company of the batch.
    """
    buckets = prepare_load(spark, path, buckets)
    batch = batch.withColumn(BUCKET, bucket_of(KEY, buckets))
    cols = batch.columns
    if not path_exists(spark, path):
        _write_buckets(batch.hint("rebalance", BUCKET), path, buckets)
        return
    batch = materialize(batch)
    keys = (batch if companies is None else companies).select(KEY).distinct()
    touched = [r[0] for r in keys.select(bucket_of(KEY, buckets)).distinct().collect()]
    stored = read_stored(spark, path, batch.schema).where(F.col(BUCKET).isin(touched)).select(*cols)
    kept = stored.join(keys, KEY, "left_anti").select(*cols)
    merged = kept.unionByName(batch)
    emptied = []
    if companies is not None:
        merged = materialize(merged)
        held, filled = ({r[0] for r in df.select(BUCKET).distinct().collect()} for df in (stored, merged))
        emptied = sorted(held - filled)
    overwrite_buckets(spark, merged, path)
    _empty_buckets(spark, path, emptied, batch.schema)


def upsert_latest(spark: SparkSession, path: str, batch: DataFrame, keys: list[str],
                  version: Column, buckets: int = DEFAULT_BUCKETS) -> list[int]:
    """Upsert rows by ``keys``, keeping per key the row with the greatest ``version``.

    Re-applying a batch, or applying batches in any order, gives the same
    table, because the merge is a per-key maximum.  Returns the touched buckets.
    """
    buckets = prepare_load(spark, path, buckets)
    batch = materialize(batch.withColumn(BUCKET, bucket_of(KEY, buckets)))
    cols = batch.columns
    touched = [r[0] for r in batch.select(BUCKET).distinct().collect()]
    if not touched:
        return []
    if path_exists(spark, path):
        stored = (read_stored(spark, path, batch.schema).where(F.col(BUCKET).isin(touched))
                  .select(*cols))
        both = stored.unionByName(batch)
    else:
        both = batch
    others = [c for c in cols if c not in keys]
    merged = (both.groupBy(*keys).agg(F.max(F.struct(version.alias("_v"), *others)).alias("_r"))
              .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others]))
    overwrite_buckets(spark, merged.select(*cols), path)
    return touched
