"""The command line runs a whole job on a data-set folder and prints its report."""

import os

from tidewater.__main__ import main


def test_cleaning_job_from_the_command_line(spark, data_root, scratch, capsys):
    assert main(["cleaning", os.path.join(data_root, "sf0.001"), f"{scratch}/cleaning"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    labels = [line.split("\t")[0] for line in lines]
    assert labels == ["Total customers", "Regions filled", "Pending orders", "Discontinued products",
                      "Segment rows", "Summary rows"]
    assert os.path.isdir(f"{scratch}/cleaning/product_sales")


def test_schema_job_appends_once_per_run_id(spark, data_root, scratch, capsys):
    ds = os.path.join(data_root, "sf0.001")
    main(["schema", ds, f"{scratch}/schema", "--run-id", "a"])
    main(["schema", ds, f"{scratch}/schema", "--run-id", "a"])
    main(["schema", ds, f"{scratch}/schema", "--run-id", "b"])
    snapshots = spark.read.parquet(f"{scratch}/schema/schema_snapshot")
    assert snapshots.count() == 24 and snapshots.select("id").distinct().count() == 24
