"""Reports: text lines, distributed top-k and approximate distinct counts."""

import datetime as dt

from pyspark.sql import functions as F
from portmeter.operators import reports
from portmeter.plans import groups


def test_report_line_format(spark):
    t = dt.datetime(2024, 3, 1, 23, 5, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [("p", t, 1234.125, None), ("p", t + dt.timedelta(days=3), -2.5, 123456789.0)],
        "name string, bucket timestamp, in_avg double, out_avg double",
    )
    lines = [r.line for r in reports.load_lines(df).orderBy("bucket").collect()]
    assert lines == ["Fri Mar  1 23:05:00 2024, 1234.13,     nan ", "Mon Mar  4 23:05:00 2024,   -2.50,123456789.00 "]
    edge = spark.createDataFrame([("p", t, 1.004999999, 2.675)], "name string, bucket timestamp, in_avg double, out_avg double")
    assert reports.load_lines(edge).collect()[0].line.endswith(",    1.00,    2.68 ")


def test_distinct_estimate_is_exact_when_small(spark):
    rows = [(1, f"port-{k}", dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)) for n in range(1, 160) for k in range(n)]
    df = spark.createDataFrame(rows, "routerip bigint, name string, poll_ts timestamp")
    df = df.withColumn("routerip", F.lit(1).cast("bigint"))
    for n in (1, 7, 50, 99, 150):
        sub = df.filter(F.col("name").isin([f"port-{k}" for k in range(n)]))
        est = reports.distinct_ports_approx(sub).collect()[0].n_ports
        assert est == n if n < 100 else abs(est - n) <= 0.05 * n
