import time

import pyarrow as pa

from rosterlens.llm.batches import checkpointed, text_parts


def test_shuffle_files_go_once_their_result_is_stored(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def shuffles():
        return {name for name in disk.getAllFiles().mkString(" ").split() if "/shuffle_" in name}

    before, value = shuffles(), spark.conf.get(setting)
    stored = checkpointed(spark.range(1000).selectExpr("id % 10 as k").groupBy("k").count())
    until = time.monotonic() + 20  # they are removed in the background
    while shuffles() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffles() - before and stored.collect()[0]["count"] == 100
    assert spark.conf.get(setting) == value


def test_a_batch_is_let_go_before_the_next_is_read():
    texts = ["é b " * 1000, None, "", "c" * 1_500_000, "d"]
    before, held = pa.total_allocated_bytes(), []

    def batches():
        for _ in range(3):
            held.append(pa.total_allocated_bytes() - before)
            yield pa.RecordBatch.from_arrays([pa.array(range(5)), pa.array(texts)], names=["id", "text"])

    found = []
    for part, own in text_parts(batches(), 1):
        found.append((part.column(0).to_pylist(), own))
        del part
    assert max(held) < 100_000
    assert found == 3 * [([0, 1, 2], [texts[0], "", ""]), ([3], [texts[3]]), ([4], ["d"])]
