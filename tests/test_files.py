import glob
import os
from tillwise.plans import star
from tillwise.schemas import CLEAN_SALES
from tillwise.sources import files


def test_csv_roundtrip_keeps_awkward_text(spark, tmp_out):
    import datetime as dt
    from decimal import Decimal

    # Made-up product names with commas, quotes, parentheses, padding and accents.
    rows = [
        ("b1", 1, 2, 'tea, "green" (loose)', dt.date(2024, 1, 2), 3, Decimal("1.50"), 2, Decimal("3.00"),
         "f", dt.datetime(2024, 1, 3, 4, 5, 6, 123456)),
        ("b2", 1, 2, "  müsli\nbar ", None, 3, None, None, Decimal("0.10"), "f", None),
        ("b2", 1, 2, "  müsli\nbar ", None, 3, None, None, Decimal("0.10"), "f", None),
        ("b3", 1, 2, "", dt.date(2024, 1, 2), 3, Decimal("-1.00"), -1, Decimal("1.00"), "", None),
    ]
    df = spark.createDataFrame(rows, CLEAN_SALES)
    path = os.path.join(tmp_out, "csv")
    files.write_csv(df, path)
    back = files.read_csv(spark, path, CLEAN_SALES)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_team_mart_is_partitioned_by_month_then_store(spark, small, tmp_out):
    path = os.path.join(tmp_out, "team")
    star.sales_team_data_mart_job(spark, small, path)
    leaves = glob.glob(os.path.join(path, "sales_month=*", "store_id=*"))
    assert leaves and all(os.listdir(leaf) for leaf in leaves)
