"""What table writers leave on disk."""

from __future__ import annotations

import time

from cohortkit.sources.storage import SHUFFLE_CLEANUP, write_table


def test_a_written_table_leaves_no_shuffle_files(spark, tmp_path):
    before = spark.conf.get(SHUFFLE_CLEANUP, None)

    def shuffles() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}
    held = shuffles()
    table = write_table(spark.range(1000).repartition(5, "id"), str(tmp_path / "table"))
    until = time.time() + 10
    while shuffles() - held and time.time() < until:
        time.sleep(0.1)
    assert not shuffles() - held
    assert table.count() == 1000
    assert spark.conf.get(SHUFFLE_CLEANUP, None) in (before, "false")
