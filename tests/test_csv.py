import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from forkline.plans.seed import seed_from_csv
from forkline.sources.csv import export_csv, read_exact_csv, scan_csv


def test_scan_csv_numbers_records_in_file_order(spark, tmp_path):
    path = tmp_path / "users.csv"
    # Made-up source rows for the test, with a quoted line break and outer spaces.
    path.write_text('userName,gPlusUserId,extra\n"  Ana ",1.0,x\n"Bo\nB",2,y\n,,z\n"Cé",3,w\n', encoding="utf-8")
    df = scan_csv(spark, str(path), ["userName", "gPlusUserId", "missing"])
    rows = [(r["seq"], r["userName"], r["gPlusUserId"], r["missing"]) for r in df.orderBy("seq").collect()]
    assert rows == [(1, "  Ana ", "1.0", None), (2, "Bo\nB", "2", None), (3, None, None, None), (4, "Cé", "3", None)]


def test_export_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, " a ", ""), (2, 'q"uote', "line\nbreak"), (3, ",", "\t")], "id long, s string, t string")
    out = os.path.join(str(tmp_path), "out")
    assert export_csv(df, out) == 3
    back = read_exact_csv(spark, out).select(F.col("id").cast("long"), "s", "t")
    assert sorted(back.collect()) == sorted(df.collect())


def test_seed_with_a_missing_source_writes_nothing(spark, tmp_path):
    (tmp_path / "raw_users.csv").write_text("userName,gPlusUserId\nAna,1\n", encoding="utf-8")
    with pytest.raises(AnalysisException):
        seed_from_csv(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
