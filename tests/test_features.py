import numpy as np
import pandas as pd
import pytest

from tests.conftest import data_dir
from tests.helpers import assert_same, duck
from tickbook.operators import indicators as ind
from tickbook.plans import features

CASES = [
    ("next_day_label", features.next_day_label, features.NEXT_DAY_LABEL_SQL),
    ("close_ratios", features.close_ratios, features.CLOSE_RATIOS_SQL),
    ("up_day_trends", features.up_day_trends, features.UP_DAY_TRENDS_SQL),
    ("lagged_return", features.lagged_return, features.LAGGED_RETURN_SQL),
    ("volume_ratio", features.volume_ratio, features.VOLUME_RATIO_SQL),
    ("volume_force", features.volume_force, features.VOLUME_FORCE_SQL),
    ("momentum", features.momentum, features.MOMENTUM_SQL),
    ("volatility", features.volatility, features.VOLATILITY_SQL),
    ("rsi", features.rsi, features.RSI_SQL),
    ("bollinger_bands", features.bollinger_bands, features.BOLLINGER_BANDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), duck(root), sql, ["symbol", "date"], rel=1e-7)


def _ema(values, span):
    a = 2.0 / (span + 1)
    out, e = [], None
    for x in values:
        e = x if e is None else a * x + (1 - a) * e
        out.append(e)
    return out


def test_recursive_averages_match_recurrence(spark):
    # Made-up closes with an odd length and a flat stretch.
    closes = [10, 11, 12, 11, 13, 13, 14, 12, 12, 12, 15, 9.5, 10.25]
    rows = [("T", (pd.Timestamp("2024-01-01") + pd.Timedelta(days=i)).date(), float(c), 100 * (i + 1))
            for i, c in enumerate(closes)]
    df = spark.createDataFrame(rows, "symbol string, date date, close double, volume bigint")
    got = ind.with_ema(df).orderBy("date").toPandas()
    e12, e26 = _ema(closes, 12), _ema(closes, 26)
    m = [None] + [e12[k - 1] - e26[k - 1] for k in range(1, len(closes))]
    s = [None, m[1]]
    for k in range(2, len(closes)):
        s.append(0.2 * m[k] + 0.8 * s[k - 1])
    assert pd.isna(got.ema_12[0]) and pd.isna(got.macd[0]) and pd.isna(got.macd_signal[1])
    for t in range(1, len(closes)):
        assert got.ema_12[t] == pytest.approx(e12[t - 1], rel=1e-12)
        assert got.ema_26[t] == pytest.approx(e26[t - 1], rel=1e-12)
        assert got.macd[t] == pytest.approx(m[t], abs=1e-12)
    for t in range(2, len(closes)):
        assert got.macd_signal[t] == pytest.approx(s[t - 1], abs=1e-12)


def test_feature_table_rows_and_no_lookahead(spark):
    # Made-up random walk: n bars give n - 1001 labelled rows, and changing a later bar never changes a predictor.
    rng = np.random.default_rng(7)
    n = 1100
    closes = np.exp(np.cumsum(rng.normal(0, 0.01, n))) * 50
    dates = pd.bdate_range("2001-01-01", periods=n)
    base = pd.DataFrame({"symbol": "W", "date": dates.date, "close": closes, "volume": rng.integers(1, 1000, n)})
    df = spark.createDataFrame(base, "symbol string, date date, close double, volume bigint")
    feats = ind.build_features(df, since=None).orderBy("date").toPandas()
    assert len(feats) == n - 1001
    changed = base.copy()
    changed.loc[n - 5:, "close"] *= 1.5
    df2 = spark.createDataFrame(changed, "symbol string, date date, close double, volume bigint")
    feats2 = ind.build_features(df2, since=None, require_label=False).orderBy("date").toPandas()
    cols = [c for c in feats.columns if c not in ("close", "tomorrow", "target")]
    a = feats[cols].iloc[: n - 1001 - 5].reset_index(drop=True)
    b = feats2[cols].iloc[: n - 1001 - 5].reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def test_constant_close_gives_no_complete_rows(spark):
    dates = pd.bdate_range("2001-01-01", periods=1010)
    base = pd.DataFrame({"symbol": "C", "date": dates.date, "close": 5.0, "volume": 10})
    df = spark.createDataFrame(base, "symbol string, date date, close double, volume bigint")
    assert ind.build_features(df, since=None).count() == 0


SQL_CASES = [
    ("class_weights", features.class_weights, features.CLASS_WEIGHTS_SQL, ["symbol"]),
    ("walk_forward_folds_small", lambda s, r: features.walk_forward_folds(s, r, 1000, 250, 0),
     features.walk_forward_folds_sql(1000, 250, 0), ["symbol", "fold"]),
    ("walk_forward_folds", features.walk_forward_folds, features.WALK_FORWARD_FOLDS_SQL, ["symbol", "fold"]),
    ("history_status", features.history_status, features.HISTORY_STATUS_SQL, ["symbol"]),
]


@pytest.mark.parametrize("name,job,sql,key", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_training_table_queries(spark, name, job, sql, key):
    root = data_dir("sf0.001")
    assert_same(job(spark, root), duck(root), sql, key)
