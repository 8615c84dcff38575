import random

import pytest
from pyspark.sql import functions as F

from flightops.operators.quantiles import exact_quantile


@pytest.mark.parametrize("values", [
    [3.0], [2.0, 1.0], [5.0] * 50 + [None], [-1e308, 1e308, 0.0, 5e-324, 1e-323],
    [random.Random(1).gauss(0, 1) * 10 ** (i % 15) for i in range(3000)] + [7.0] * 1500])
def test_quantiles_equal_the_gathering_aggregate(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value double").repartition(4)
    for share in (0.0, 0.5, 0.99):
        expected = df.agg(F.percentile("value", F.lit(share))).first()[0]
        assert exact_quantile(df, "value", share) == pytest.approx(expected, rel=1e-14)


def test_no_values_have_no_quantile(spark):
    assert exact_quantile(spark.createDataFrame([(None,)], "value double"), "value", 0.5) is None
