"""The shared work folder and one-time materialisation of intermediates."""

from __future__ import annotations

from pagewise.session import materialize, work_dir


def test_materialize_keeps_rows_and_lives_in_work_folder(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    out = materialize(df.where("k > 0"))
    assert sorted(out.collect(), key=lambda r: (r.k, r.v or "")) == \
        sorted(df.collect(), key=lambda r: (r.k, r.v or ""))
    files = out.inputFiles()
    assert files and all(work_dir(spark).split(":")[-1] in f for f in files)
    # the lineage is cut: the plan reads the written table, not the source rows
    assert "LocalTableScan" not in out._jdf.queryExecution().optimizedPlan().toString()
