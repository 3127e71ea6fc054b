"""General table operators on small tables built here, with NULLs, ties and odd column names."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import bin_intervals, format_percent, label_when, sigmoid
from tessera.operators.profiling import constant_columns, drop_constant_columns, drop_sparse_columns, profile_summary
from tessera.operators.relational import intersect_shortlists, join_chain, join_left, join_trimmed, keep_top_groups
from tessera.sources import scan_csv_nulls


def test_joins_keep_left_rows_and_rename_clashes(spark):
    left = spark.createDataFrame([(" Aland\t", 1), ("Bo", 2), (None, 3)], "name string, a int")
    right = spark.createDataFrame([("Aland", 10), ("Bo ", 20)], "country string, b int")
    trimmed = {r["a"]: r["b"] for r in join_trimmed(left, right, "name", "country").collect()}
    assert trimmed == {1: 10, 2: 20, 3: None}
    nulls = join_left(left, spark.createDataFrame([(None, 7)], "name string, c int"), ["name"]).collect()
    assert {r["a"]: r["c"] for r in nulls}[3] == 7
    base = spark.createDataFrame([(1, "p")], "id int, v string")
    other = spark.createDataFrame([(1, "q"), (1, "r")], "id int, v string")
    chained = join_chain(base, [other], "id")
    assert chained.columns == ["id", "v_x", "v_y"] and chained.count() == 2


def test_top_groups_and_shortlist_intersection(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), ("c", 1), ("c", 1), ("c", 1)], "g string, x int")
    kept = {r["g"] for r in keep_top_groups(df, "g", F.count(F.lit(1)), 1, also=["b"]).collect()}
    assert kept == {"c", "b"}
    s1 = spark.createDataFrame([("a", 1), ("b", 2)], "k string, r1 int")
    s2 = spark.createDataFrame([("b", 5), ("c", 6)], "k string, r2 int")
    assert [tuple(r) for r in intersect_shortlists([s1, s2], "k").collect()] == [("b", 2, 5)]


def test_column_cleaning_by_profile(spark):
    df = spark.createDataFrame([(1, None, "k", 1.0), (2, None, "k", 2.0), (3, 5, "k", None)],
                               "id int, sparse int, const string, x double")
    assert drop_sparse_columns(df, 0.5).columns == ["id", "const", "x"]
    assert [r["column_name"] for r in constant_columns(df).collect()] == ["const"]
    assert drop_constant_columns(df).columns == ["id", "sparse", "x"]
    summary = profile_summary(df, ["x"]).first()
    assert (summary["min"], summary["q1"], summary["median"], summary["max"], summary["missing"]) == (1.0, 1.25, 1.5, 2.0, 1)


def test_expressions(spark):
    df = spark.createDataFrame([(None, 19.0), (True, 20.0), (False, 105.0)], "b boolean, x double")
    out = df.select(
        label_when(F.col("b"), 1, 0).alias("sql_style"),
        label_when(F.col("b"), 1, 0, keep_null=True).alias("kept"),
        bin_intervals("x", [20, 30, 40, 50, 60, 70, 80, 90, 100]).alias("band"),
        format_percent(F.col("x") / 3).alias("pct"),
        sigmoid(F.lit(0.0)).alias("half"),
    ).collect()
    assert [r["sql_style"] for r in out] == [0, 1, 0]
    assert [r["kept"] for r in out] == [None, 1, 0]
    assert [r["band"] for r in out] == [0, 1, 9]
    assert [r["pct"] for r in out] == ["6.33%", "6.67%", "35.00%"]
    assert out[0]["half"] == 0.5


def test_csv_with_several_missing_tokens(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "extract.csv")
    with open(path, "w") as f:
        f.write("id,kind,count\n1,?,3\n2,NA,\n3,x,bad\n4,,7\n")
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("kind", T.StringType()),
                           T.StructField("count", T.IntegerType())])
    rows = [tuple(r) for r in scan_csv_nulls(spark, path, schema).orderBy("id").collect()]
    assert rows == [(1, None, 3), (2, None, None), (3, "x", None), (4, None, 7)]
