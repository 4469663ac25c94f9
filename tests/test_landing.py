"""Atomic publication: batches, versions and folder replacement."""

import os


def test_replace_folder_keeps_the_old_data_aside(spark, tmp_path):
    from millrace.plans.transfer import replace_folder

    folder = str(tmp_path / "landed" / "t")
    replace_folder(spark, spark.range(2).toDF("k"), folder)
    replace_folder(spark, spark.range(7).toDF("k"), folder)
    assert spark.read.parquet(folder).count() == 7
    kept = [n for n in os.listdir(tmp_path / "landed") if n.startswith("_replaced-")]
    assert len(kept) == 1
