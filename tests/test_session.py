"""Storing of intermediate tables."""

import time

from cardrisk.session import FREE_SHUFFLES, stored


def test_storing_a_table_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    files = lambda: disk.getAllFiles().size()
    before, setting = files(), spark.conf.get(FREE_SHUFFLES)
    rows = stored(spark.range(10_000).repartition(7, "id"), "numbers")
    end = time.monotonic() + 20
    while files() > before and time.monotonic() < end:  # executors remove them in the background
        time.sleep(0.1)
    assert files() <= before
    assert rows.count() == 10_000 and spark.conf.get(FREE_SHUFFLES) == setting
