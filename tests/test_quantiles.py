import pytest
from pyspark.sql import functions as F

from tablero.operators.quantiles import exact_quantiles

WANTED = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p90": 0.9, "p100": 1.0}


@pytest.mark.parametrize("most_sorted", [50, 10_000])
def test_equals_percentile(spark, most_sorted):
    i = F.col("id")
    rows = spark.range(60_000).select(
        F.when(i % 5 == 0, "many values").when(i % 5 == 1, "few values").when(i % 5 == 2, None)
        .when(i < 200, "small").otherwise("mostly one").alias("kind"), (i % 2).alias("half"),
        F.when(i % 11 == 0, None).when(i % 5 == 0, F.rand(3) * 1e6).when(i % 5 == 1, F.floor(F.rand(4) * 3))
        .when(i % 5 == 2, F.exp(F.randn(5) * 20)).when(F.rand(7) < 0.9, 5.0).otherwise(F.randn(6)).alias("v"))
    rows = spark.createDataFrame(rows.toPandas().astype({"v": float}), rows.schema)
    rows = rows.withColumn("v", F.nanvl("v", F.lit(None).cast("double")))
    want = rows.groupBy("kind", "half").agg(*[F.percentile("v", q).alias(name) for name, q in WANTED.items()])
    found = exact_quantiles(rows, ["kind", "half"], "v", WANTED, most_sorted)
    assert sorted(map(str, found.collect())) == sorted(map(str, want.collect()))
