"""Every job with oracle SQL returns exactly what the SQL states.

The folder ``odd`` holds nulls, repeated rows, repeated keys, corrections and
bad date keys; ``sf0.01`` is a larger clean-ish sample.
"""

import pytest
import support

from navline import jobs
from navline.plans import oracle_sql, oracle_sql_names

HEADLINE = [
    "mart_fund_quarterly_performance", "int_fund_performance_snapshots", "irr_inputs", "j_curve",
    "allocate_to_investors", "investor_capital_accounts", "latest_scorecard", "cashflows_by_date_role",
    "commitment_investor_ranks", "fund_investor_concentration",
]


@pytest.fixture(scope="module")
def odd_duck():
    return support.duck(support.data_dir("odd"))


@pytest.fixture(scope="module")
def sf_duck():
    return support.duck(support.data_dir("sf0.01"))


@pytest.mark.parametrize("name", oracle_sql_names())
def test_odd_rows(spark, odd_duck, name):
    df = getattr(jobs, name)(spark, support.data_dir("odd"))
    support.assert_same(df, odd_duck, oracle_sql(name))
