"""What a job's own tables leave behind while it runs."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from trigon import session
from trigon.session import Scratch


def shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def test_shuffles_behind_a_kept_table_are_removed(spark):
    scratch, before = Scratch(spark, "test"), shuffle_files(spark)
    table = scratch.keep(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    until = time.time() + 20
    while (left := shuffle_files(spark) - before) and time.time() < until:
        time.sleep(0.1)
    assert not left
    assert table.agg(F.sum("count")).first()[0] == 1000
    scratch.close()


def test_tables_are_written_in_small_tasks(spark, monkeypatch):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    before = [spark.conf.get(name) for name in names]
    monkeypatch.setattr(session, "TASK_BYTES", 20_000)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    try:
        scratch = Scratch(spark, "test")
        table = scratch.keep(spark.range(40_000).groupBy("id").count())
        assert len(table.inputFiles()) == 4  # one for each shuffle partition: none were put together
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.parallelismFirst")
    assert [spark.conf.get(name) for name in names] == before
    scratch.close()
