"""Frame unwrapping, routing and stamping against Python's own JSON reading of every frame."""

import json
import os

import duckdb
import pytest

from tickwise.plans import ingestion


def _frames(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(f"SELECT frame_id, received_at, frame FROM read_parquet('{root}/ws_frames.parquet')").fetchall()


def _model(root):
    out = {}
    for frame_id, received_at, text in _frames(root):
        try:
            obj = json.loads(text)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        stream = obj.get("stream") if isinstance(obj.get("stream"), str) else ""
        payload = obj["data"] if obj.get("data") is not None else obj
        topic = "ticks.quotes" if "@" in stream and stream.split("@")[-1] == "bookTicker" else "ticks.trades"
        key = payload.get("s") if isinstance(payload, dict) and payload.get("s") is not None \
            else stream.split("@")[0].upper()
        stamp = received_at.strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00"
        value = dict(payload, ingestion_timestamp=stamp) if isinstance(payload, dict) else payload
        out[frame_id] = (stream, payload, topic, key, value)
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_frames_match_python_reading(spark, sf):
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    want = _model(root)
    unwrapped = {r.frame_id: (r.stream, json.loads(r.payload)) for r in ingestion.unwrap_envelopes(spark, root).collect()}
    assert unwrapped == {k: v[:2] for k, v in want.items()}
    ingested = {r.frame_id: (r.topic, r.msg_key, json.loads(r.value))
                for r in ingestion.ingest_ws_frames(spark, root).collect()}
    assert ingested == {k: v[2:] for k, v in want.items()}
