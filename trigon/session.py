"""Session helpers: the shared folder used for checkpoints and written tables.

Jobs that cut lineage (iterations, streaming state) write to the folder that the session
names in ``spark.checkpoint.dir``, so a lost executor never loses state. On a cluster it must
be storage that all executors share.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"
#: Whether a query's shuffle files go when it ends, and not only when the driver collects garbage.
_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: How many bytes of a file and of a shuffle go to one task at most, while a table is written.
_TASK_SIZES = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
#: Ids take few bytes once compressed, so a task's usual 64 or 128 MB would be tens of millions of rows to sort or count in memory.
TASK_BYTES = 16 << 20


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output; an error if the session names none."""
    root = spark.conf.get(_CONF, None)
    if not root:
        raise RuntimeError(f"start the Spark session with {_CONF} set to a folder that all executors share")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run of one job."""
    return f"{shared_root(spark).rstrip('/')}/trigon/{name}-{uuid.uuid4().hex[:12]}"


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, on whatever file system it names; none if nothing is there."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def computed_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, for a plan that uses it in several places.

    A session that names no shared folder gets ``df`` itself, which is then computed at each use.
    """
    spark = df.sparkSession
    return Scratch(spark, name).keep(df) if spark.conf.get(_CONF, None) else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it with a short lineage.

    Used by iterative jobs so that each round's plan does not grow with the round number
    and so that a lost executor recomputes from the last checkpoint, not from the input.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


class Scratch:
    """Tables that one job writes for itself under the shared folder, as compressed Parquet.

    ``keep`` writes a table and returns it read back, with its lineage cut. Nothing reads the
    shuffles behind it again, so their files are removed as soon as it is written. Tasks are kept
    small meanwhile, so their memory does not grow with the table. ``drop`` removes
    a table written by the same object once the job has moved past it. So iterations do not pile
    up files.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._root, self._paths = spark, scratch_path(spark, name), {}

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self._root}/{len(self._paths)}"
        conf = df.sparkSession.conf
        before = {name: conf.get(name) for name in (_REMOVE_SHUFFLES, *_TASK_SIZES)}
        conf.set(_REMOVE_SHUFFLES, "true")
        for name in _TASK_SIZES:
            conf.set(name, str(min(TASK_BYTES, self._bytes(before[name]))))
        try:
            df.write.parquet(path)
        finally:
            for name, value in before.items():
                conf.set(name, value)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._paths[len(self._paths)] = (table, path)
        return table

    def _bytes(self, size: str) -> int:
        return self._spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)

    def drop(self, table: DataFrame) -> None:
        for known, path in self._paths.values():
            if known is table:
                target = self._spark._jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(target, True)

    def close(self) -> None:
        """Remove every table that this object wrote, once its job needs none of them."""
        for table, _ in self._paths.values():
            self.drop(table)
