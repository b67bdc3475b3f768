import pytest

from tests.conftest import data_dir
from tests.helpers import assert_same, duck
from tickbook.plans import ledger

CASES = [
    ("positions", ledger.positions, ledger.POSITIONS_SQL, ["user_id", "symbol"]),
    ("cost_basis", ledger.cost_basis, ledger.COST_BASIS_SQL, ["user_id", "symbol"]),
    ("cash_balances", ledger.cash_balances, ledger.CASH_BALANCES_SQL, ["user_id"]),
    ("latest_quotes", ledger.latest_quotes, ledger.LATEST_QUOTES_SQL, ["symbol"]),
    ("position_values", ledger.position_values, ledger.POSITION_VALUES_SQL, ["user_id", "symbol"]),
    ("account_values", ledger.account_values, ledger.ACCOUNT_VALUES_SQL, ["user_id"]),
    ("portfolio_statements", ledger.portfolio_statements, ledger.PORTFOLIO_STATEMENTS_SQL, ["user_id", "symbol"]),
    ("sellable_positions", ledger.sellable_positions, ledger.SELLABLE_POSITIONS_SQL, ["user_id", "symbol"]),
    ("trade_history", ledger.trade_history, ledger.TRADE_HISTORY_SQL, ["trade_id"]),
    ("ledger_anomalies", ledger.ledger_anomalies, ledger.LEDGER_ANOMALIES_SQL, ["user_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql, key):
    root = data_dir(folder)
    assert_same(job(spark, root), duck(root), sql, key)
