"""The whole training table and the rows to score against a direct pandas evaluation of the formulas."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import duck
from tickbook.plans import features, market
from tickbook.sources.schemas import PREDICTORS


def _ema(x: np.ndarray, span: int) -> np.ndarray:
    a, out = 2.0 / (span + 1), np.empty(len(x))
    for k, v in enumerate(x):
        out[k] = v if k == 0 else a * v + (1 - a) * out[k - 1]
    return out


def brute_force(g: pd.DataFrame) -> pd.DataFrame:
    """All predictors of one symbol's bars (sorted by date), straight from their definitions."""
    c = g["close"].to_numpy(float)
    v = g["volume"].to_numpy(float)  # NaN for a missing volume
    n = len(c)
    out = {"symbol": g["symbol"].to_numpy(), "date": g["date"].to_numpy(), "close": c}
    nan = np.full(n, np.nan)
    tomorrow = np.r_[c[1:], np.nan]
    out["target"] = np.where(np.isnan(tomorrow), np.nan, (tomorrow > c).astype(float))
    up = np.r_[0, (c[1:] > c[:-1]).astype(int)]
    r = np.r_[np.nan, c[1:] / c[:-1] - 1]
    d = np.r_[0.0, c[1:] - c[:-1]]
    for h in (2, 5, 60, 250, 1000):
        cr, tr = nan.copy(), nan.copy()
        for t in range(h, n):
            cr[t] = c[t - 1] / c[t - h:t].mean()
            tr[t] = up[max(t - h - 1, 0):t - 1].sum()
        out[f"close_ratio_{h}"], out[f"trend_{h}"] = cr, tr
    out["return1"] = np.r_[nan[:2], c[1:-1] / c[:-2] - 1] if n >= 2 else nan
    vr = nan.copy()
    for t in range(5, n):
        w = v[t - 5:t]
        if not np.isnan(w).any() and w.mean() != 0:
            vr[t] = v[t - 1] / w.mean()
    out["volume_ratio_5"] = vr
    out["volume_force"] = np.r_[np.nan, v[:-1]] * np.abs(out["return1"])
    for m in (5, 30):
        mo = nan.copy()
        mo[m + 1:] = c[m:-1] / c[:-m - 1] - 1
        out[f"momentum_{m}"] = mo
        vo = nan.copy()
        for t in range(m + 2, n):
            vo[t] = np.std(r[t - m - 1:t - 1], ddof=1)
        out[f"volatility_{m}"] = vo
    rs = nan.copy()
    for t in range(14, n):
        ks = range(t - 15, t - 1)
        gains = np.array([max(d[k], 0) if k >= 0 else 0.0 for k in ks]).mean()
        losses = np.array([max(-d[k], 0) if k >= 0 else 0.0 for k in ks]).mean()
        rs[t] = 100 - 100 / (1 + gains / losses) if losses > 0 else (100.0 if gains > 0 else np.nan)
    out["rsi_14"] = rs
    e12, e26 = _ema(c, 12), _ema(c, 26)
    macd = np.r_[np.nan, (e12 - e26)[:-1]]
    sig = np.full(n, np.nan)
    if n > 1:
        sig[1:] = _ema(macd[1:], 9)
    out["macd"], out["macd_signal"] = macd, np.r_[np.nan, sig[:-1]]
    out["macd_histogram"] = out["macd"] - out["macd_signal"]
    mid, sd = nan.copy(), nan.copy()
    for t in range(20, n):
        mid[t], sd[t] = c[t - 20:t].mean(), np.std(c[t - 20:t], ddof=1)
    out["bb_middle"], out["bb_upper"], out["bb_lower"] = mid, mid + 2 * sd, mid - 2 * sd
    out["bb_width"] = (out["bb_upper"] - out["bb_lower"]) / mid
    return pd.DataFrame(out)


def _clean(root):
    df = duck(root).execute(market.LOAD_BARS_SQL + " ORDER BY symbol, date").df()
    df["date"] = pd.to_datetime(df["date"]).dt.date
    return df


def _compare(got: pd.DataFrame, want: pd.DataFrame, key):
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    assert len(got) == len(want) > 0
    assert (got[key].astype(str).to_numpy() == want[key].astype(str).to_numpy()).all()
    for p in PREDICTORS:
        np.testing.assert_allclose(got[p].to_numpy(float), want[p].to_numpy(float), rtol=1e-7, atol=1e-9,
                                   err_msg=p)


def test_build_feature_table_matches_brute_force(spark):
    root = data_dir("sf0.001")
    clean = _clean(root)
    clipped = clean[pd.to_datetime(clean["date"]) >= pd.Timestamp("1990-01-01")]
    want = pd.concat([brute_force(g.sort_values("date")) for _, g in clipped.groupby("symbol")])
    want = want.dropna(subset=PREDICTORS + ["target"])
    got = features.build_feature_table(spark, root).toPandas()
    _compare(got, want, ["symbol", "date"])


def test_latest_feature_rows_match_brute_force(spark):
    root = data_dir("odd")
    clean = _clean(root)
    rows = []
    for _, g in clean.groupby("symbol"):
        b = brute_force(g.sort_values("date").tail(1100)).iloc[[-1]]
        rows.append(b)
    want = pd.concat(rows).dropna(subset=PREDICTORS).rename(columns={"date": "as_of"})
    got = features.latest_feature_rows(spark, root).toPandas()
    _compare(got, want, ["symbol", "as_of"])


def test_stale_mode_scores_the_bar_before_the_newest(spark):
    from tickbook.operators import indicators as ind
    clean = market.usable_bars(spark, data_dir("sf0.001"))
    fresh = {r.symbol: r.as_of for r in ind.latest_feature_rows(clean).collect()}
    stale = {r.symbol: r.as_of for r in ind.latest_feature_rows(clean, require_label=True).collect()}
    newest = {r.symbol: r.d for r in clean.groupBy("symbol").agg(F.max("date").alias("d")).collect()}
    assert fresh and set(fresh) == set(stale)
    for s in fresh:
        assert fresh[s] == newest[s] and stale[s] < fresh[s]
