"""Offsets and links of many matches in one text."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from gridmetry.llm.spans import running


@pytest.mark.parametrize("n", [0, 1, 63, 64, 65, 128, 1000])
def test_running_values(spark, n):
    numbers = [(i * 37) % 101 - 50 for i in range(n)]
    row = spark.createDataFrame([(numbers,)], "v array<int>").select(running(F.col("v"), lambda a, b: a + b), running(F.col("v"), F.greatest, -99)).first()
    assert row[0] == list(accumulate(numbers, initial=0)) and row[1] == list(accumulate(numbers, max, initial=-99))
