"""JSON-text jobs against Python's JSON parser on the small table set."""

import json

import pandas as pd

from data import data_root
from rillet.plans import equipment, records


def _values(table):
    df = pd.read_parquet(data_root() / "sf0.001" / f"{table}.parquet")
    return df.drop_duplicates(["partition", "offset"])


def _obj(v):
    try:
        o = json.loads(v) if v is not None and v.lstrip(" \t\r\n").startswith("{") else None
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


def test_metric_relay_round_trips(spark):
    got = {(r.partition, r.offset): r for r in records.metric_relay(spark, str(data_root() / "sf0.001")).collect()}
    for rec in _values("metric_records").itertuples():
        o = _obj(rec.value)
        ts = o.get("timestamp") if o else None
        ok = (o is not None and isinstance(o.get("name"), str)
              and (isinstance(ts, int) and not isinstance(ts, bool) or isinstance(ts, str) and ts.lstrip("-").isdigit())
              and isinstance(o.get("fields", {}), (dict, type(None))) and isinstance(o.get("tags", {}), (dict, type(None))))
        key = (rec.partition, rec.offset)
        assert (key in got) == ok, rec.value
        if ok:
            out = json.loads(got[key].json)
            assert set(out) == {"name", "timestamp", "fields", "tags"}
            assert out["name"] == o["name"] and out["timestamp"] == int(ts)
            assert out["fields"] == (o.get("fields") or {})
            assert out["tags"] == {k: (v if isinstance(v, str) else json.dumps(v)) if v is not None else None
                                   for k, v in (o.get("tags") or {}).items()}


def test_encode_records_omits_nulls(spark):
    rows = records.encode_records(spark, str(data_root() / "sf0.001")).collect()
    runs = {(r.equipment_number, r.end_package_time): r.asDict()
            for r in equipment.equipment_status_runs(spark, str(data_root() / "sf0.001")).collect()}
    assert len(rows) == len(runs)
    for r in rows:
        src = runs[(r.equipment_number, r.end_package_time)]
        out = json.loads(r.json)
        assert set(out) == {k for k, v in src.items() if v is not None}
        assert all(out[k] == src[k] for k in out)


def test_decode_keyed_json_maps_every_field(spark):
    got = {(r.partition, r.offset): r for r in
           records.decode_keyed_json(spark, str(data_root() / "sf0.001")).collect()}
    for rec in _values("status_records").itertuples():
        if rec.value is None or not rec.value.strip():
            assert (rec.partition, rec.offset) not in got
            continue
        o = _obj(rec.value)
        if o is None:
            assert (rec.partition, rec.offset) not in got
            continue
        row = got[(rec.partition, rec.offset)]
        emp = o.get("employee")
        assert row.key == ("" if emp is None else emp if isinstance(emp, str) else json.dumps(emp))
        assert set(row.fields) == set(o)
        for k, v in o.items():
            if isinstance(v, str):
                assert row.fields[k] == v
            elif v is None:
                assert row.fields[k] is None
            elif isinstance(v, (int, float)) and not isinstance(v, bool):
                assert float(row.fields[k]) == float(v)
