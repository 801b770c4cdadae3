"""Tables that a job replaces while others read them.

Overwriting a Parquet folder deletes the old rows before the new ones are written: readers find
nothing in between, and a run that fails there leaves no table at all. Here every run writes to a
new folder under the table's own and only then adds one line to the table's list of versions.
Readers take the newest line, so they see either the old rows or the new ones, always whole.
Earlier versions stay on disk for readers that still use them; remove them by age.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def publish(df: DataFrame, base: str, buckets: int | None = None, bucket_key: str | None = None) -> DataFrame:
    """Write ``df`` as the newest version of the table at ``base`` and return it read back.

    With ``bucket_key`` the rows are laid out in ``buckets`` files by a hash of that column, sorted
    within each, as ``read_published`` needs for joins and aggregates on it without a shuffle.
    """
    version = f"version-{uuid.uuid4().hex}"
    writer = df.write.format("parquet").option("path", f"{base}/{version}")
    if bucket_key:
        writer.bucketBy(buckets, bucket_key).sortBy(bucket_key).saveAsTable(_view_name(version))
    else:
        writer.save()
    line = [(time.time_ns(), version, df.schema.json(), buckets, bucket_key)]
    schema = "written_ns long, version string, schema string, buckets int, bucket_key string"
    df.sparkSession.createDataFrame(line, schema).coalesce(1).write.mode("append").parquet(f"{base}/versions")
    return read_published(df.sparkSession, base)


def _view_name(version: str) -> str:
    return "published_" + version.removeprefix("version-")


def read_published(spark: SparkSession, base: str) -> DataFrame:
    """The newest complete version of the table at ``base``; fails when none was ever written.

    A bucketed version is registered in the session's catalog, where Spark looks for the layout.
    """
    newest = spark.read.parquet(f"{base}/versions").orderBy(F.desc("written_ns"), "version").first()
    schema, path = StructType.fromJson(json.loads(newest["schema"])), f"{base}/{newest['version']}"
    if not newest["bucket_key"]:
        return spark.read.schema(schema).parquet(path)
    name, key = _view_name(newest["version"]), f"`{newest['bucket_key']}`"
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{path}' "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {newest['buckets']} BUCKETS"
        )
    return spark.table(name)

