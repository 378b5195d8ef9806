"""Consumer, lake and loader jobs against a brute-force Python reading of the same tables.

The Python side applies the acceptance rules message by message: strict UTF-8, one JSON
value without bare NaN or repeated keys, an object with a non-null ticker.
"""

from __future__ import annotations

import json

import duckdb
import pandas as pd
import pytest

from quotelake.plans import ingestion
from tests.compare import diff_rows, same_json
from tests.conftest import tables_dir

FOLDERS = ("sf0.001", "odd")


class _Reject(ValueError):
    pass


def _no_constants(name):
    raise _Reject(name)


def _unique_keys(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Reject("repeated key")
    return dict(pairs)


def parse_strict(text: str, literal_numbers: bool = False):
    """One JSON value, or raise: no NaN/Infinity, no repeated keys."""
    extra = {"parse_int": str, "parse_float": str} if literal_numbers else {}
    return json.loads(text, parse_constant=_no_constants, object_pairs_hook=_unique_keys, **extra)


def classify(value: bytes | None):
    """(reason, text, doc) of one message value; reason is None when accepted."""
    if value is None:
        return "not_json", None, None
    text = value.decode("utf-8", errors="replace")
    try:
        strict = value.decode("utf-8")
        doc = parse_strict(strict, literal_numbers=True)
    except (UnicodeDecodeError, ValueError):
        return "not_json", text, None
    if not isinstance(doc, dict):
        return "not_json", text, None
    if doc.get("ticker") is None:
        return "no_ticker", text, doc
    return None, text, doc


def _text(v) -> str:
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def messages(spark, folder):
    rows = spark.read.parquet(f"{tables_dir(folder)}/quote_messages.parquet").collect()
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def accepted(spark, folder):
    out = []
    for r in messages(spark, folder):
        reason, text, doc = classify(None if r["value"] is None else bytes(r["value"]))
        if reason is None:
            ticker = _text(doc["ticker"])
            ts = doc.get("timestamp")
            key_time = _text(ts) if ts is not None else str(int(r["timestamp"].timestamp() // 1))
            key = f"{ticker}/{ticker}_{key_time}.json"
            out.append((r, ticker, key_time, key, text))
    return out


def latest_per_key(spark, folder):
    best = {}
    for r, ticker, _, key, text in accepted(spark, folder):
        rank = (r["timestamp"], r["partition"], r["offset"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r, ticker, text)
    return best


@pytest.mark.parametrize("folder", FOLDERS)
def test_message_rejects(spark, folder):
    expected = []
    for r in messages(spark, folder):
        reason, text, _ = classify(None if r["value"] is None else bytes(r["value"]))
        if reason is not None:
            expected.append((r["partition"], r["offset"], reason, text))
    actual = [tuple(x) for x in ingestion.message_rejects(spark, tables_dir(folder)).collect()]
    assert not diff_rows(actual, expected), diff_rows(actual, expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_require_ticker_key_time_and_object_key(spark, folder):
    acc = accepted(spark, folder)
    where = tables_dir(folder)
    got = [tuple(x) for x in ingestion.require_ticker(spark, where).collect()]
    assert not diff_rows(got, [(r["partition"], r["offset"], t, txt) for r, t, _, _, txt in acc])
    got = [tuple(x) for x in ingestion.key_time_fallback(spark, where).collect()]
    problems = diff_rows(got, [(r["partition"], r["offset"], kt) for r, _, kt, _, _ in acc])
    assert not problems, problems
    got = [tuple(x) for x in ingestion.object_key(spark, where).collect()]
    assert not diff_rows(got, [(r["partition"], r["offset"], k) for r, _, _, k, _ in acc])


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_decode(spark, folder):
    got = {(r["partition"], r["offset"]): r for r in ingestion.json_decode(spark, tables_dir(folder)).collect()}
    msgs = messages(spark, folder)
    assert len(got) == len(msgs)
    for m in msgs:
        row = got[(m["partition"], m["offset"])]
        try:
            doc = parse_strict(bytes(m["value"]).decode("utf-8")) if m["value"] is not None else None
            ok = m["value"] is not None
        except (UnicodeDecodeError, ValueError):
            ok = False
        assert row["parsed"] == ok, (m, row)
        if ok:
            assert json.loads(row["document"]) == doc
        else:
            assert row["document"] is None


@pytest.mark.parametrize("folder", FOLDERS)
def test_lake_write_and_archive(spark, folder):
    where = tables_dir(folder)
    acc = accepted(spark, folder)
    log = ingestion.lake_write(spark, where).collect()
    assert sorted((r["partition"], r["offset"], r["object_key"], r["symbol"]) for r in log) == sorted(
        (r["partition"], r["offset"], k, t) for r, t, _, k, _ in acc
    )
    best = latest_per_key(spark, folder)
    objects = ingestion.archive_topic_to_lake(spark, where).collect()
    assert len(objects) == len(best)
    for o in objects:
        (ts, part, off), r, ticker, text = best[o["object_key"]]
        assert (o["partition"], o["offset"], o["symbol"], o["received_at"]) == (part, off, ticker, ts)
        assert same_json(o["payload"], text)
    lww = ingestion.last_write_wins(spark, where).collect()
    assert sorted((r["object_key"], r["partition"], r["offset"]) for r in lww) == sorted(
        (k, v[0][1], v[0][2]) for k, v in best.items()
    )


@pytest.mark.parametrize("folder", FOLDERS)
def test_topic_subscribe_and_resume(spark, folder):
    where = tables_dir(folder)
    msgs = messages(spark, folder)

    def text(v):
        return None if v is None else bytes(v).decode("utf-8", errors="replace")

    expected = [(m["partition"], m["offset"], text(m["value"])) for m in msgs]
    got = [tuple(r) for r in ingestion.resume_replay(spark, where).collect()]
    assert not diff_rows(got, expected)
    sub = [(r["partition"], r["offset"], r["value"]) for r in ingestion.topic_subscribe(spark, where).collect()]
    assert not diff_rows(sub, expected)


def _loadable(body: str) -> bool:
    try:
        return isinstance(parse_strict(body), dict)
    except ValueError:
        return False


@pytest.mark.parametrize("folder", FOLDERS)
def test_raw_load_and_loader(spark, folder):
    where = tables_dir(folder)
    objects = spark.read.parquet(f"{where}/lake_objects.parquet").collect()
    expected = {o["object_key"]: o for o in objects if o["object_key"].endswith(".json") and _loadable(o["body"])}
    for job in (ingestion.raw_load, ingestion.load_lake_to_raw):
        rows = job(spark, where).collect()
        assert len(rows) == len(expected) == len({r["source_key"] for r in rows})
        for r in rows:
            assert json.loads(r["data"]) == json.loads(expected[r["source_key"]]["body"])
            if "last_modified" in r.asDict():
                assert r["last_modified"] == expected[r["source_key"]]["last_modified"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_topic_publish_round_trip(spark, folder):
    where = tables_dir(folder)
    bodies = sorted(o["body"] for o in spark.read.parquet(f"{where}/lake_objects.parquet").collect() if o["body"])
    rows = ingestion.topic_publish(spark, where).collect()
    assert sorted(bytes(r["value"]).decode("utf-8") for r in rows) == bodies
    assert all(r["key"] is None and r["topic"] == "stock-quotes" for r in rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_encode_round_trip(spark, folder):
    where = tables_dir(folder)
    quotes = {r["poll_id"]: r.asDict() for r in ingestion.normalize_response(spark, where).collect()}
    encoded = ingestion.json_encode(spark, where).collect()
    assert len(encoded) == len(quotes)
    for r in encoded:
        doc = json.loads(r["value"])
        want = {k: v for k, v in quotes[r["poll_id"]].items() if k != "poll_id"}
        assert doc == want
