"""Tables on Parquet folders whose readers outlive every write.

A write never changes or removes a file: it adds a version, a folder of its own that
counts once Spark has put its commit marker there.  A table may be split by one column,
such as the trading day.  Readers take each part from the newest version that holds it, so
a write stores only the parts that changed, and a query that began before it still finds
its files.  Versions that no part is read from any more can be removed by the storage's
own lifecycle rules.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlytics.operators.dedupe import latest_per_key

#: Table property that tells which version a catalog table shows, and of which folder.
SHOWN = "barlytics.shown"


def _found(spark: SparkSession, pattern: str) -> list[str]:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().toString() for f in fs.globStatus(p) or ()]


def versions(spark: SparkSession, path: str) -> list[str]:
    """Committed versions of a table, oldest first."""
    return sorted(f.split("/")[-2] for f in _found(spark, f"{path}/version=*/_SUCCESS"))


def version_number(version: str) -> int:
    return int(version.removeprefix("version=").split("-")[0])


def newest_version(spark: SparkSession, path: str) -> int:
    """Number of the newest version; 0 if there is none."""
    return max(map(version_number, versions(spark, path)), default=0)


def parts(spark: SparkSession, path: str, by: str, since: int = 0) -> dict[str, str]:
    """Value and version of each part that was written after version ``since``."""
    done = {v for v in versions(spark, path) if version_number(v) > since}
    held = sorted(f.rsplit("/", 2)[1:] for f in _found(spark, f"{path}/version=*/{by}=*"))
    return {part.split("=", 1)[1]: version for version, part in held if version in done}


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed version, or files written by a plain append."""
    return any(f.rsplit("/", 1)[1][0] not in "_." for f in _found(spark, f"{path}/*")) if not versions(spark, path) else True


def publish(df: DataFrame, path: str, by: str | None = None, number: int | None = None) -> str:
    """Add ``df`` as a version.  With ``by``, it replaces only the parts that ``df`` has rows of."""
    number = number or max(time.time_ns(), newest_version(df.sparkSession, path) + 1)
    version = f"version={number:020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.partitionBy(by) if by else df.write
    writer.parquet(f"{path}/{version}")
    return version


def read_table(spark: SparkSession, path: str, schema: StructType | str | None = None, by: str | None = None) -> DataFrame:
    """The table as it is now, whatever is written later; empty if nothing is stored yet and ``schema`` is given."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    done = versions(spark, path)
    folders = [f"{path}/{v}" for v in done[-1:]]
    if by:
        owned = parts(spark, path, by)
        every = [f.rsplit("/", 2)[1] for f in _found(spark, f"{path}/version=*/{by}=*")]
        whole = {v for v in done if every.count(v) == list(owned.values()).count(v)}
        folders = sorted({f"{path}/{v}" if v in whole else f"{path}/{v}/{by}={part}" for part, v in owned.items()})
    if not folders:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema) if schema else spark.read
    rows = reader.option("basePath", path).parquet(*folders).drop("version")
    return rows.select(*schema.names) if schema else rows


def upsert(df: DataFrame, path: str, keys: Sequence[str], newest: Sequence[str], by: str) -> None:
    """Insert new keys and replace stored rows by newer ones; only parts with rows in ``df`` are written.

    Of the stored and incoming rows of a key, the greatest by the ``newest`` columns is
    kept (see ``latest_per_key``), so a replay changes nothing.  If another writer adds a
    version meanwhile, the rows of both are merged again.
    """
    spark = df.sparkSession
    known = versions(spark, path)
    while True:
        merged = df
        if known:
            touched = [r[0] for r in df.select(by).distinct().collect()]
            stored = read_table(spark, path, df.schema, by).where(F.col(by).isin(touched))
            merged = latest_per_key(df.unionByName(stored), keys, newest)
        mine = publish(merged.hint("rebalance", by), path, by)
        now = versions(spark, path)
        if set(now) <= {*known, mine}:
            return
        known = now


def bring_up_to_date(spark: SparkSession, source: str, source_schema: StructType | str, path: str,
                     derive: Callable[[DataFrame], DataFrame], by: str = "trade_date",
                     reaches: Callable[[DataFrame, list[str]], DataFrame] | None = None) -> DataFrame:
    """Bring the table at ``path`` up to date with the one at ``source`` that it derives from.

    Only parts of the source that were written since the last time are read, and
    ``derive`` must make each part of its result from the same part of the source.  Where
    a part also depends on others, ``reaches`` gets the whole result and the changed parts
    and returns the rows that these reach; their parts are stored anew.  A version carries
    the number of the source's version that it follows, so no other state is kept.
    """
    newest, seen = newest_version(spark, source), newest_version(spark, path)
    changed = sorted(parts(spark, source, by, seen))
    rows = read_table(spark, source, source_schema, by)
    schema = derive(rows).schema
    if newest > seen:
        if reaches is None:
            result = derive(rows.where(F.col(by).isin(changed)))
        else:
            result = derive(rows)
            reached = [r[0] for r in reaches(result, changed).select(by).distinct().collect()]
            result = result.where(F.col(by).isin(reached))
        publish(result.hint("rebalance", by), path, by, newest)
    return read_table(spark, path, schema, by)


def new_files(spark: SparkSession, source: str, ledger: str) -> list[Row]:
    """Files of ``source`` that are new or changed since ``mark_landed`` noted them in ``ledger``.

    Spark lists the files, by size and time of change; their content isn't read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source).select(
        F.col("path").alias("file"), F.concat_ws(" ", "length", F.unix_micros("modificationTime")).alias("state"))
    if table_exists(spark, ledger):
        files = files.join(spark.read.schema("file string, state string").parquet(ledger), ["file", "state"], "left_anti")
    return files.orderBy("file").collect()


def mark_landed(spark: SparkSession, files: list[Row], ledger: str) -> None:
    """Note files as landed.  Call it after their rows are stored: a crash before it only lands them again."""
    spark.createDataFrame(files, "file string, state string").coalesce(1).write.mode("append").parquet(ledger)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table's rows and schema with ``df``."""
    version = publish(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/{version}")


def overwrite_keep_columns(df: DataFrame, path: str) -> DataFrame:
    """Replace the rows but keep columns the table already had.

    Old columns missing from ``df`` stay in the schema, filled with nulls; new columns
    are added.
    """
    spark = df.sparkSession
    if versions(spark, path):
        old = read_table(spark, path).schema
        df = df.unionByName(spark.createDataFrame([], old), allowMissingColumns=True)
        df = df.select(*old.names, *[c for c in df.columns if c not in old.names])
    return overwrite_table(df, path)


def keyed_append(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Append the rows of ``df`` whose key is not stored yet.

    ``df`` must hold one row per key.  A rerun, or a restart after a partial
    run, appends nothing that is already there.
    """
    spark = df.sparkSession
    keys = list(keys)
    if table_exists(spark, path):
        stored = spark.read.parquet(path).select(*keys)
        df = df.join(stored, keys, "left_anti")
    df.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a catalog table if it exists; the files of a table made by ``name_table`` stay."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def name_table(spark: SparkSession, name: str, path: str, schema: StructType, by: str) -> DataFrame:
    """Show the newest state of the table at ``path`` under ``name`` in the catalog, and read it from there.

    Only parts that changed since the last call get a new location.  A table of that name
    that this function didn't make is left alone and raises ValueError.
    """
    shown = {}
    if exists := spark.catalog.tableExists(name):
        shown = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
        if SHOWN not in shown:
            raise ValueError(f"{name} exists and is another table")
    folder, _, number = shown.get(SHOWN, "").rpartition("@")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    if exists and (folder != path or sorted(spark.table(name).dtypes) != sorted((f.name, f.dataType.simpleString()) for f in schema)):
        drop_table(spark, name)
        exists = False
    if not exists:
        number = "0"
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({by}) LOCATION '{path}' TBLPROPERTIES ('{SHOWN}' = '{path}@0')")
    newest, changed = newest_version(spark, path), parts(spark, path, by, int(number))
    places = [(f"PARTITION ({by} = '{part}')", f"LOCATION '{path}/{version}/{by}={part}'") for part, version in changed.items()]
    if places:
        before = {r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
        if added := [f"{part} {place}" for (part, place), value in zip(places, changed) if f"{by}={value}" not in before]:
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(added)}")
        for (part, place), value in zip(places, changed):
            if f"{by}={value}" in before:
                spark.sql(f"ALTER TABLE {name} {part} SET {place}")
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{SHOWN}' = '{path}@{newest}')")
    return spark.table(name).select(*schema.names)
