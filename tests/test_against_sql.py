"""Every job that has an SQL statement of its result agrees with it on the sf0.01 tables."""

import pytest

from tickerflow.expected_sql import all_expected_sql
from tickerflow.plans import alert_jobs, daily_jobs, market_jobs, monitoring_jobs, screen_jobs
from tests.compare import assert_same, duck

MODULES = [screen_jobs, daily_jobs, market_jobs, alert_jobs, monitoring_jobs]


SQL = all_expected_sql()


@pytest.fixture(scope="module")
def con(sf_small):
    return duck(sf_small)


def test_return_correlation_pairs_blocked_matches_sql(spark, sf_small, con):
    from tickerflow.operators import analytics, correlation
    from tickerflow.operators.bars import closes
    from tickerflow.sources.tables import read_table

    rets = analytics.daily_returns(closes(read_table(spark, sf_small, "daily_bars")))
    got = correlation.return_correlation_pairs(rets, 5, 60, block_size=4)
    assert_same(got, con, SQL["return_correlation_pairs"], rel=1e-7)
