"""API responses: acceptance, unnesting, landing per page and the partitioned paged source."""

import collections
import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import bike_model as M
from table_helpers import table_dir
from starload.plans import extraction
from starload.plans.bikes import LoadTimes
from starload.plans.warehouse import Warehouse
from starload.sources import pages
from starload.sources.listing import PageFailed

T = dt.datetime(2026, 9, 1, 10)


def _responses(spark):
    # Made-up responses, including the failure shapes the API produces.
    bodies = [
        (1, 1, 1, 200, '{"bikes": [{"id": 1}, {"id": "2"}]}'),
        (2, 1, 2, 200, '{"bikes": [{"id": 2}, 5]}'),
        (3, 1, 3, 429, None),
        (4, 1, 4, 200, '{"error": "rate limited"}'),
        (5, 1, 5, 200, '{"bikes": [{"id": 1}'),
        (6, 1, 6, 200, '<html>oops</html>'),
        (7, 1, 7, 200, '{"bikes": []}'),
        (8, 1, 8, 200, '{"bikes": [], "bikes": [{"id": 3}]}'),
        (9, 2, 1, 502, '{"bikes": [{"id": 9}]}'),
    ]
    return spark.createDataFrame(
        [(pid, run, page, f"https://api.example/search?page={page}", T, status, body)
         for pid, run, page, status, body in bodies],
        "page_id bigint, run_id bigint, page int, url string, fetched_at timestamp_ntz, http_status int, body string",
    )


def test_page_reasons(spark):
    got = {r["page_id"]: r["reason"] for r in pages.page_status(_responses(spark)).collect()}
    assert got == {1: None, 2: None, 3: "http_status", 4: "no_bikes_array", 5: "unparsable", 6: "unparsable",
                   7: None, 8: "repeated_key", 9: "http_status"}


def test_unnest_keeps_non_objects_and_positions(spark):
    recs = pages.page_records(_responses(spark), keep=["page_id"]).select(
        "page_id", "element", F.to_json("record").alias("r")
    )
    assert sorted(tuple(r) for r in recs.collect()) == [(1, 1, '{"id":1}'), (1, 2, '{"id":"2"}'), (2, 1, '{"id":2}'),
                                                         (2, 2, "5")]


def test_land_and_read_back_per_page(spark, tmp_path):
    responses = _responses(spark)
    n = extraction.land_pages(responses, str(tmp_path))
    assert n == 4
    back = extraction.read_landed_pages(spark, str(tmp_path)).select(
        "run_id", "page", "url", "element", "id", F.to_json("record").alias("r")
    )
    assert sorted((tuple(r) for r in back.collect()), key=repr) == [
        (1, 1, "https://api.example/search?page=1", 1, "1", '{"id":1}'),
        (1, 1, "https://api.example/search?page=1", 2, "2", '{"id":"2"}'),
        (1, 2, "https://api.example/search?page=2", 1, "2", '{"id":2}'),
        (1, 2, "https://api.example/search?page=2", 2, None, "5"),
    ]
    assert not any(":" in name for _, dirs, files in os.walk(tmp_path) for name in dirs + files)


def test_paged_source_reads_each_page_once(spark, tmp_path):
    for run, page, body in [(1, 1, '{"bikes": [{"id": 1}]}\n'), (1, 2, "ünïcode\r\n")]:
        (tmp_path / f"r{run}p{page}.json").write_bytes(body.encode("utf-8"))
    template = "file://" + str(tmp_path) + "/r{run_id}p{page}.json"
    got = pages.read_paged(spark, template, [1], pages=(1, 3), partitions=2, timeout=5, retries=0).collect()
    assert sorted((r["run_id"], r["page"], r["ok"], r["body"]) for r in got) == [
        (1, 1, True, '{"bikes": [{"id": 1}]}\n'), (1, 2, True, "ünïcode\r\n"), (1, 3, False, None)]


def test_extraction_lands_every_page_or_fails(spark, tmp_path):
    # Made-up listing: page 2 is broken and page 3 missing at first, page 5 is the end.
    def put(page, body):
        (tmp_path / f"r1p{page}.json").write_text(body)

    for page, body in [(1, '{"bikes": [{"id": 1}]}'), (2, "<html>"), (4, '{"bikes": [{"id": 4}]}'), (5, '{"bikes": []}')]:
        put(page, body)
    template = "file://" + str(tmp_path) + "/r{run_id}p{page}.json"
    options = {"first_wave": 2, "attempts": 2, "pause": 0}
    with pytest.raises(PageFailed, match=r"\(1, 2\)"):
        extraction.extract_and_land(spark, template, [1], str(tmp_path / "lake"), **options)
    put(2, '{"bikes": [{"id": 2}, 5]}')
    put(3, '{"bikes": [{"id": 3}]}')
    got = extraction.extract_and_land(spark, template, [1], str(tmp_path / "lake"), **options).filter("accepted").collect()
    assert sorted((r["page"], r["records"]) for r in got) == [(1, 1), (2, 2), (3, 1), (4, 1)]
    assert extraction.read_landed_pages(spark, str(tmp_path / "lake/landed")).count() == 5


def test_page_files_load_into_a_warehouse(spark, tmp_path):
    responses = _responses(spark)
    for page_id, text in [(1, '[\n{"id": 1,\n"stolen": true},\n{"id": "2"}]'), (2, '[{"id": 2, "serial": "x"}, 5]'), (7, '[{"id": 1}')]:
        (tmp_path / f"files/page_id={page_id}").mkdir(parents=True)
        (tmp_path / f"files/page_id={page_id}/part-0.txt").write_text(text)
    wh = Warehouse(str(tmp_path / "warehouse"), LoadTimes(), feed=extraction.PAGES)
    assert len(extraction.load_page_files(wh, str(tmp_path / "files"), responses)) == 1
    facts = wh.facts(spark).orderBy("surrogateId").select("page_id", "url", "element", "bikeid", "fact", "bike_sk").collect()
    assert [tuple(r) for r in facts] == [
        (1, "https://api.example/search?page=1", 1, 1, "stolen", 1), (1, "https://api.example/search?page=1", 2, 2, "found", 2),
        (2, "https://api.example/search?page=2", 1, 2, "found", 2),
    ]
    reasons = {r["page_id"]: r["reason"] for r in wh.quarantine(spark).collect()}
    assert reasons == {3: "http_status", 4: "no_bikes_array", 5: "unparsable", 6: "unparsable", 7: "unparsable", 8: "repeated_key", 9: "http_status"}
    assert [r[0] for r in wh.stage(spark).select("url").distinct().orderBy("url").collect()] == [f"https://api.example/search?page={p}" for p in (1, 2)]
    assert extraction.load_page_files(wh, str(tmp_path / "files"), responses) == []
    assert wh.facts(spark).count() == 3


# ----- against a brute-force reading of the stored responses ---------------------------------

def _accepted(row):
    if row["http_status"] != 200 or row["body"] is None:
        return None
    try:
        doc = json.loads(row["body"], object_pairs_hook=M._no_repeats, parse_constant=M._reject)
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("bikes"), list):
        return None
    return doc["bikes"]


@pytest.fixture(scope="module", params=["sf0.001", "odd", "sf0.1"])
def responses(request):
    folder = table_dir(request.param)
    return folder, pq.read_table(f"{folder}/api_pages.parquet").to_pylist()


def test_fetch_health_and_cross_duplicates(spark, responses):
    folder, rows = responses
    health = collections.defaultdict(lambda: [0, 0, 0, set()])
    pages_of = collections.defaultdict(set)
    for r in rows:
        h = health[r["run_id"]]
        h[0] += 1
        bikes = _accepted(r)
        if bikes is not None:
            h[1] += 1
            h[2] += len(bikes)
            for b in bikes:
                key = M.key_text(b.get("id")) if isinstance(b, dict) else None
                if key is not None:
                    h[3].add(key)
                    pages_of[(r["run_id"], key)].add(r["page"])
    expected = sorted((run, n, a, n - a, recs, len(ids)) for run, (n, a, recs, ids) in health.items())
    assert sorted(tuple(r) for r in extraction.page_fetch_health(spark, folder).collect()) == expected
    dups = sorted((run, key, len(ps), min(ps), max(ps)) for (run, key), ps in pages_of.items() if len(ps) > 1)
    assert sorted(tuple(r) for r in extraction.page_cross_duplicates(spark, folder).collect()) == dups


def test_pages_to_dimension_equals_runs_applied_in_order(spark, responses):
    folder, rows = responses
    run_ts = {}
    for r in rows:
        run_ts[r["run_id"]] = max(run_ts.get(r["run_id"], r["fetched_at"]), r["fetched_at"])
    active, dim, sk = {}, [], 1
    for ts in sorted(set(run_ts.values())):
        last = {}
        together = [r for r in rows if run_ts[r["run_id"]] == ts]
        for r in sorted(together, key=lambda r: (r["run_id"], r["page"], r["page_id"])):
            for b in _accepted(r) or []:
                if isinstance(b, dict):
                    t = M.typed({"raw": b})
                    if t["id"] is not None:
                        last[t["id"]] = t
        for key in sorted(last):
            t = last[key]
            h = M.fingerprint([key, *[t[f] for f in M.TRACKED]])
            cur = active.get(key)
            if cur is not None and cur["entryHash"] == h:
                continue
            if cur is not None:
                cur["valid_to"], cur["isActive"] = ts, False
            v = {"surrogateId": sk, "id": key, **{f: t[f] for f in M.TRACKED}, "valid_from": ts,
                 "valid_to": M.OPEN_END, "isActive": True, "entryHash": h}
            sk += 1
            dim.append(v)
            active[key] = v
    expected = sorted(tuple(v.values()) for v in dim)
    assert sorted(tuple(r) for r in extraction.pages_to_dimension(spark, folder).collect()) == expected


def test_a_task_hands_over_pages_before_they_pile_up(tmp_path, monkeypatch):
    for page in range(1, 8):
        (tmp_path / f"1-{page}").write_text("ä" * 1000, encoding="utf-8")
    monkeypatch.setattr(pages, "BATCH_CHARS", 2000)
    reader = pages.PagedApiReader({"url": f"file://{tmp_path}/{{run_id}}-{{page}}", "pages": "1-8", "partitions": "1"})
    batches = list(reader.read(reader.partitions()[0]))
    assert [b.num_rows for b in batches] == [2, 2, 2, 2]
    got = [(r["page"], r["ok"], r["body"]) for b in batches for r in b.to_pylist()]
    assert got == [(page, page < 8, "ä" * 1000 if page < 8 else None) for page in range(1, 9)]
