"""The log of a streaming result stays cheap to read however many batches it has."""

from __future__ import annotations

from clickflow.config import run_folder
from clickflow.streaming.runner import batch_writer, latest_rows


def test_reads_open_few_files_after_many_batches(spark):
    out = f"{run_folder(spark, 'update_log')}/out"
    write = batch_writer(out, keys=["key"], summary_every=4)
    rows = lambda n: spark.createDataFrame([(n % 3, n), (100 + n, n)], "key long, value long").coalesce(1)
    assert latest_rows(spark, out, ["key"], rows(0).schema).count() == 0
    for n in range(14):
        write(rows(n), n)
    write(rows(11), 11)  # a retried batch that also wrote a summary
    read = latest_rows(spark, out, ["key"], rows(0).schema)
    assert {r["key"]: r["value"] for r in read.collect()} == {0: 12, 1: 13, 2: 11} | {100 + n: n for n in range(14)}
    batches = {name.split("_batch=")[1].split("/")[0] for name in read.inputFiles() if "_batch=" in name}
    assert batches == {"12", "13"}
