import pytest

from tests.conftest import data_dir
from tests.helpers import assert_same, duck
from tickbook.plans import market

CASES = [
    ("load_bars", market.load_bars, market.LOAD_BARS_SQL, ["symbol", "date"]),
    ("bar_rejects", market.bar_rejects, market.BAR_REJECTS_SQL, None),
    ("clip_history", market.clip_history, market.CLIP_HISTORY_SQL, ["symbol", "date"]),
    ("trailing_90_day_bars", market.trailing_90_day_bars, market.TRAILING_90_DAY_BARS_SQL, ["symbol", "date"]),
    ("ninety_day_change", market.ninety_day_change, market.NINETY_DAY_CHANGE_SQL, ["symbol"]),
    ("scoring_history", market.scoring_history, market.SCORING_HISTORY_SQL, ["symbol", "date"]),
    ("symbol_report", market.symbol_report, market.SYMBOL_REPORT_SQL, ["symbol"]),
    ("ingest_quote_payloads", market.ingest_quote_payloads, market.INGEST_QUOTE_PAYLOADS_SQL, ["payload_id"]),
    ("quote_payload_rejects", market.quote_payload_rejects, market.QUOTE_PAYLOAD_REJECTS_SQL, ["payload_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql, key):
    root = data_dir(folder)
    assert_same(job(spark, root), duck(root), sql, key)


def test_payload_shapes(spark):
    # Made-up quote service responses covering each outcome.
    rows = [
        (1, " abc ", '{"chart":{"result":[{"meta":{"shortName":"Abc Inc","regularMarketPrice":1.5}}]}}'),
        (2, " abc ", '{"chart":{"result":[{"meta":{}}]}}'),
        (3, " abc ", '{"chart":{"result":[{}]}}'),
        (4, " abc ", '{"chart":{"result":[]}}'),
        (5, " abc ", '{"chart":{"result":null}}'),
        (6, " abc ", "oops"),
        (7, "　 ", '{"chart":{"result":[{"meta":{}}]}}'),
        (8, "abc", ""),
        (9, "abc", None),
        (10, "abc", '{"chart":{"result":[{"meta":{"regularMarketPrice":"12"}}]}}'),
        (11, "abc", '{"chart":{"result":[{"meta":{"regularMarketPrice":2.00005}}]}}'),
    ]
    df = spark.createDataFrame(rows, "payload_id bigint, symbol string, body string") \
        .selectExpr("payload_id", "symbol", "timestamp'2026-01-01 00:00:00' AS ts", "body")
    from tickbook.operators.quotes import split_quote_payloads
    good, bad = split_quote_payloads(df)
    got = {r.payload_id: (r.symbol, r.name, float(r.price), r.price_missing) for r in good.collect()}
    assert got == {1: ("ABC", "Abc Inc", 1.5, False), 2: ("ABC", "ABC", 0.0, True),
                   10: ("ABC", "ABC", 0.0, True), 11: ("ABC", "ABC", 2.0001, False)}
    reasons = {r.payload_id: r.reason for r in bad.collect()}
    assert reasons == {3: "no_meta", 4: "no_result", 5: "no_result", 6: "bad_json", 7: "no_symbol",
                       8: "no_body", 9: "no_body"}


def test_loading_writes_usable_and_rejected_bars(spark, tmp_path):
    root = data_dir("odd")
    market.load_bars(spark, root, out_dir=str(tmp_path))
    con = duck(root)
    assert_same(spark.read.parquet(f"{tmp_path}/bars_clean"), con, market.LOAD_BARS_SQL, ["symbol", "date"])
    assert_same(spark.read.parquet(f"{tmp_path}/bar_rejects"), con, market.BAR_REJECTS_SQL, None)
