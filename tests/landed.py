"""Builders for small landed tables used by the tests.

All payloads, ids and names here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from fxforge.sources.payloads import RAW_PAYLOAD_SCHEMA

CURRENCY_SCHEMA = (
    "raw_id string, sync_id bigint, extracted_at timestamp_ntz, id bigint, code string, short_code string, "
    "name string, symbol string, precision int, subunit int, subunit_to_unit int, symbol_first boolean, "
    "decimal_mark string, thousands_separator string"
)


def payload(raw_id, response, extracted_at, sync_id=1, meta='{"code":200}'):
    text = response if isinstance(response, str) or response is None else json.dumps(response)
    return (raw_id, sync_id, extracted_at, meta, text)


def currency(raw_id, code, name, extracted_at, sync_id=1):
    return (raw_id, sync_id, extracted_at, 1, None, code, name, None, 2, 100, 100, True, ".", ",")


def write_tables(spark, folder, latest=(), historical=(), timeseries=(), currencies=()):
    """Write the four raw tables as Parquet under ``folder`` and return it."""
    for name, rows in (("fx_latest_raw", latest), ("fx_historical_raw", historical), ("fx_timeseries_raw", timeseries)):
        spark.createDataFrame(list(rows), RAW_PAYLOAD_SCHEMA).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame(list(currencies), CURRENCY_SCHEMA).write.parquet(f"{folder}/currency_list_raw.parquet")
    return folder


T0 = dt.datetime(2024, 3, 5, 1, 0, 0)


def scenario_tables(spark, folder):
    """One USD/EUR story across the three feeds, plus odd rows the pipeline must survive."""
    currencies = [
        currency("c1", "USD", "Dollar", T0),
        currency("c2", "EUR", "Euro", T0),
        currency("c3", "MXN", "Peso", T0),
        currency("c4", "eur", "lower-case code", T0),
    ]
    timeseries = [
        payload("t1", {"2024-03-01": {"EUR": 0.5}, "2024-03-02": {"EUR": 0.625}, "2024-03-04": {"EUR": 0.75}}, T0),
        payload("t2", {"2024-3-9": {"EUR": 9.0}}, T0),
    ]
    historical = [payload("h1", {"base": "USD", "date": "2024-03-01", "rates": {"EUR": 0.25}}, T0)]
    latest = [
        payload("l1", {"base": "USD", "date": "2024-03-02T12:00:00Z", "rates": {"EUR": 0.75, "USD": 1, "MXN": 17}}, T0),
        payload("l1", {"base": "USD", "date": "2024-03-02T12:00:00Z", "rates": {"EUR": 0.75, "USD": 1, "MXN": 17}}, T0),
        payload("l2", None, T0, meta='{"code":503}'),
        payload("l3", {"base": " usd", "date": "02/03/2024", "rates": {}}, T0),
        payload("l4", {"base": "GBP", "date": "2019-12-31T00:00:00Z", "rates": {"EUR": "1.17", "USD": None}}, T0),
    ]
    return write_tables(spark, folder, latest, historical, timeseries, currencies)
