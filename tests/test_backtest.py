"""The backtest against models fitted month by month in numpy."""

import numpy as np
import pytest

from tarmac import schema as S
from tarmac.plans import backtest as B
from tarmac.plans.flights import targeted
from tarmac.operators import cleaning as C
from tarmac.sources.tables import read_table
from tests.plain_model import PlainModel

def one_month(train, test):
    """The expected report of one month."""
    model = PlainModel(train)
    predicted = model.predict(test)
    known = ~np.isnan(predicted)
    errors = test.label.to_numpy(float)[known]
    rmse = [np.sqrt(np.mean((errors - p) ** 2)) if len(errors) else None for p in (predicted[known], train.label.mean())]
    return [len(train), model.kept, int((~known).sum()), len(errors), *rmse]


def expected(rows):
    months = sorted(rows.delivery_month.unique())
    return [[m, *one_month(rows[rows.delivery_month < m], rows[rows.delivery_month == m])] for m in months[1:]]


def assert_same(found, want):
    assert len(found) == len(want)
    for row, other in zip(sorted(found, key=lambda r: r[0]), want):
        assert list(row[:5]) == other[:5]
        assert row[5:] == (None, None) if other[5] is None else np.allclose(row[5:], other[5:], rtol=1e-8)


@pytest.fixture(scope="module")
def flights(spark, small_dir):
    records = read_table(spark, small_dir, "flight_records").withColumn(B.MONTH, B.delivery_month())
    return targeted(C.clean_flights(records, keys=[B.MONTH]), S.ARR_DELAY).toPandas()


def test_every_month_equals_a_model_of_its_own(spark, small_dir, flights):
    assert_same([tuple(r) for r in B.delivery_backtest(spark, small_dir).collect()], expected(flights))


def test_constant_columns_labels_and_later_deliveries(spark, flights):
    rows = flights.head(60).copy()
    rows["delivery_month"] = [["2008-01", "2008-02", "2008-03"][i // 20] for i in range(60)]
    rows["Distance"] = 7
    rows.loc[rows.delivery_month == "2008-01", "label"] = 5
    full = [tuple(r) for r in B.backtest(spark.createDataFrame(rows)).collect()]
    assert_same(full, expected(rows))
    part = [tuple(r) for r in B.backtest(spark.createDataFrame(rows.head(40))).collect()]
    assert part == [r for r in full if r[0] == "2008-02"]
    assert B.backtest(spark.createDataFrame(rows.head(20))).count() == 0
    assert B.backtest(spark.createDataFrame(rows).limit(0)).count() == 0
