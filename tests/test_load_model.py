"""The bike load and its reports against a brute-force model, on small and on odd tables."""

import collections
import datetime as dt
import math
import re

import pytest

import bike_model as M
from table_helpers import table_dir
from starload.plans import landing, star

FOLDERS = ["sf0.001", "odd"]


def _sorted(items):
    """Sorted by text form, so rows holding NULLs and mixed types still order."""
    return sorted(items, key=repr)


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    folder = table_dir(request.param)
    dim, facts = M.load(M.read_lines(folder))
    return folder, dim, facts


def _dim_tuples(dim):
    return _sorted(
        (v["surrogateId"], v["id"], *[v[f] for f in M.TRACKED], v["valid_from"], v["valid_to"], v["isActive"],
         v["entryHash"])
        for v in dim
    )


def _fact_tuples(facts):
    return _sorted((f["surrogateId"], f["bikeid"], f["date"], f["fact"], f["location"], f["batch_id"], f["bike_sk"])
                  for f in facts)


def test_incremental_load_equals_model(spark, case):
    folder, dim, _ = case
    got = _sorted(tuple(r) for r in star.incremental_load(spark, folder).collect())
    assert got == _dim_tuples(dim)


def test_backfill_equals_incremental_load(spark, case):
    folder, dim, _ = case
    got = _sorted(tuple(r) for r in star.scd2_backfill(spark, folder).collect())
    assert got == _dim_tuples(dim)


def test_fact_load_equals_model(spark, case):
    folder, _, facts = case
    got = _sorted(tuple(r) for r in star.fact_load(spark, folder).collect())
    assert got == _fact_tuples(facts)


def test_rerun_after_stop_equals_clean_load(spark, case):
    folder, _, facts = case
    got = _sorted(tuple(r) for r in star.incremental_load_rerun(spark, folder).collect())
    assert got == _fact_tuples(facts)


def test_snapshot_at_batch_30_equals_load_of_first_30(spark, case):
    folder, _, _ = case
    lines = [r for r in M.read_lines(folder) if r["batch_id"] <= 30]
    dim, _ = M.load(lines)
    got = _sorted(tuple(r) for r in star.dim_snapshot_at_batch(spark, folder).collect())
    assert got == _dim_tuples(dim)


def test_quarantine_equals_model(spark, case):
    folder, _, _ = case
    got = _sorted(tuple(r) for r in landing.quarantine_bad_lines(spark, folder).collect())
    assert got == _sorted(M.quarantine(M.read_lines(folder)))


def test_stage_marks(spark, case):
    folder, _, facts = case
    per_batch = collections.Counter(f["batch_id"] for f in facts)
    got = {r["batch_id"]: (r["records"], r["ingested_at"]) for r in star.stage_mark_ingested(spark, folder).collect()}
    assert got == {b: (n, M.batch_ts(b)) for b, n in per_batch.items()}


def test_current_and_as_of(spark, case):
    folder, dim, _ = case
    current = _sorted(tuple(r) for r in star.dim_bike_current(spark, folder).collect())
    assert current == _sorted((v["surrogateId"], v["id"], *[v[f] for f in M.TRACKED], v["valid_from"], v["entryHash"])
                             for v in dim if v["isActive"])
    t = dt.datetime(2026, 10, 1, 12)
    as_of = _sorted(tuple(r) for r in star.dim_bike_as_of(spark, folder).collect())
    assert as_of == _sorted((v["surrogateId"], v["id"], *[v[f] for f in M.TRACKED])
                           for v in dim if v["valid_from"] <= t < v["valid_to"])


def _norm(text):
    """Trimmed, white-space runs made one space, lower-cased; NULL stays NULL."""
    if text is None:
        return None
    return re.sub(r"[ \t\n\x0b\f\r]+", " ", text).strip(" ").lower()


def test_location_topk(spark, case):
    folder, _, facts = case
    counts = collections.Counter((f["fact"], _norm(f["location"])) for f in facts if _norm(f["location"]))
    expected = []
    for label in ("found", "stolen"):
        ranked = sorted(((-n, p) for (lab, p), n in counts.items() if lab == label))[:10]
        expected += [(label, i, p, -n) for i, (n, p) in enumerate(ranked, start=1)]
    got = _sorted(tuple(r) for r in star.theft_location_topk(spark, folder).collect())
    assert got == _sorted(expected)


def test_recovery_and_still_stolen(spark, case):
    folder, _, facts = case
    by_bike = collections.defaultdict(list)
    for f in sorted(facts, key=lambda f: f["surrogateId"]):
        if f["bikeid"] is not None:
            by_bike[f["bikeid"]].append(f)
    recov, still = [], []
    for bike, fs in by_bike.items():
        stolen = next((f for f in fs if f["fact"] == "stolen"), None)
        if stolen:
            found = next((f for f in fs if f["fact"] == "found" and f["surrogateId"] > stolen["surrogateId"]), None)
            if found:
                recov.append((bike, stolen["surrogateId"], found["surrogateId"], stolen["batch_id"],
                              found["batch_id"], found["location"]))
        last = fs[-1]
        if last["fact"] == "stolen":
            still.append((bike, last["surrogateId"], last["date"], last["location"], last["batch_id"]))
    assert _sorted(tuple(r) for r in star.recovery_report(spark, folder).collect()) == _sorted(recov)
    assert _sorted(tuple(r) for r in star.bikes_still_stolen(spark, folder).collect()) == _sorted(still)


def test_monthly_trend_and_orphans(spark, case):
    folder, _, facts = case
    lo, hi = dt.date(2000, 1, 1), dt.date(2027, 5, 18)
    dated = [f for f in facts if f["date"] is not None and lo <= f["date"] <= hi]
    months = collections.Counter(((f["date"].year, f["date"].month), f["fact"]) for f in dated)
    first = min((f["date"].year, f["date"].month) for f in dated)
    last = max((f["date"].year, f["date"].month) for f in dated)
    expected = []
    y, m = first
    while (y, m) <= last:
        expected.append((y, m, months[((y, m), "stolen")], months[((y, m), "found")]))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    assert _sorted(tuple(r) for r in star.monthly_theft_trend(spark, folder).collect()) == _sorted(expected)
    orphans = _sorted((f["surrogateId"], f["bikeid"], f["date"], f["batch_id"]) for f in facts
                     if f["date"] is not None and not lo <= f["date"] <= hi)
    assert _sorted(tuple(r) for r in star.fact_calendar_orphans(spark, folder).collect()) == orphans


def test_date_coverage(spark, case):
    folder, _, facts = case
    lo, hi = dt.date(2000, 1, 1), dt.date(2027, 5, 18)
    years = {}
    for f in facts:
        d = f["date"]
        row = years.setdefault(d.year if d is not None else None, [0, 0, 0, 0, 0])
        row[0] += 1
        if d is None:
            row[4] += 1
        elif d < lo:
            row[2] += 1
        elif d > hi:
            row[3] += 1
        else:
            row[1] += 1
    expected = _sorted((y, *row) for y, row in years.items())
    assert _sorted(tuple(r) for r in star.dim_date_coverage(spark, folder).collect()) == expected


def test_distinct_reports(spark, case):
    folder, _, facts = case
    groups = {}
    for f in facts:
        if f["bikeid"] is None:
            continue
        k = (f["bikeid"], f["date"], f["fact"], f["location"])
        n, sk = groups.get(k, (0, math.inf))
        groups[k] = (n + 1, min(sk, f["surrogateId"]))
    expected = _sorted((*k, n, sk) for k, (n, sk) in groups.items())
    assert _sorted(tuple(r) for r in star.theft_reports_distinct(spark, folder).collect()) == expected


def test_change_log_and_churn(spark, case):
    folder, dim, _ = case
    by_id = collections.defaultdict(list)
    for v in dim:
        by_id[v["id"]].append(v)
    log = []
    for vs in by_id.values():
        vs.sort(key=lambda v: v["valid_from"])
        for prev, cur in zip(vs, vs[1:]):
            log.append((cur["surrogateId"], cur["id"], cur["valid_from"],
                        [f for f in M.TRACKED if prev[f] != cur[f]]))
    assert _sorted(tuple(r) for r in star.attribute_change_log(spark, folder).collect()) == _sorted(log)
    assert all(entry[3] for entry in log)
    churn = sorted(((-len(vs), k) for k, vs in by_id.items()))[:20]
    expected = [(i, k, -n, min(v["valid_from"] for v in by_id[k]), max(v["valid_from"] for v in by_id[k]))
                for i, (n, k) in enumerate(churn, start=1)]
    assert _sorted(tuple(r) for r in star.bike_version_churn_topk(spark, folder).collect()) == _sorted(expected)


def test_manufacturer_week(spark, case):
    folder, dim, facts = case
    maker = {v["surrogateId"]: v["manufacturer_name"] for v in dim}
    lo, hi = dt.date(2000, 1, 1), dt.date(2027, 5, 18)
    counts = collections.Counter(
        (maker[f["bike_sk"]], f["date"].year, f["date"].isocalendar()[1], f["fact"])
        for f in facts if f["bike_sk"] is not None and f["date"] is not None and lo <= f["date"] <= hi
    )
    got = _sorted(tuple(r) for r in star.thefts_by_manufacturer_week(spark, folder).collect())
    assert got == _sorted((*k, n) for k, n in counts.items())


def test_approximate_reports_within_bounds(spark, case):
    folder, _, facts = case
    recs = [M.typed(r) | {"batch_id": r["batch_id"]} for r in M.records(M.read_lines(folder))]
    exact = collections.defaultdict(set)
    for r in recs:
        if r["id"] is not None:
            exact[r["batch_id"]].add(r["id"])
    for r in landing.approx_distinct_bikes_per_batch(spark, folder).collect():
        n = len(exact[r["batch_id"]])
        assert (r["bikes_est"] == n) if n < 100 else abs(r["bikes_est"] - n) <= 0.05 * n
    lags = collections.defaultdict(list)
    for f in facts:
        if f["date"] is not None:
            day = dt.date(2026, 9, 1) + dt.timedelta(days=f["batch_id"] - 1)
            lags[f["batch_id"]].append((day - f["date"]).days)
    for r in star.approx_report_lag_quantiles(spark, folder).collect():
        xs = sorted(lags[r["batch_id"]])
        n = len(xs)
        assert r["n"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
    stolen = collections.Counter(_norm(f["location"]) for f in facts if f["fact"] == "stolen" and _norm(f["location"]))
    total = sum(stolen.values())
    got = {r["place"]: r["reports_est"] for r in star.approx_top_places(spark, folder).collect()}
    assert {p for p, n in stolen.items() if n >= 0.01 * total} <= set(got)
    assert all(stolen[p] >= 0.005 * total and abs(got[p] - stolen[p]) <= 0.005 * total for p in got)


def test_stage_fact_reconciliation(spark, case):
    folder, dim, facts = case
    recs = [M.typed(r) | {"batch_id": r["batch_id"]} for r in M.records(M.read_lines(folder))]
    expected = []
    for b in sorted({r["batch_id"] for r in recs}):
        ts = M.batch_ts(b)
        rs = [r for r in recs if r["batch_id"] == b]
        expected.append((
            b, len(rs), sum(1 for f in facts if f["batch_id"] == b), sum(1 for r in rs if r["id"] is None),
            len({r["id"] for r in rs if r["id"] is not None}),
            sum(1 for v in dim if v["valid_from"] == ts), sum(1 for v in dim if v["valid_to"] == ts),
            len({v["id"] for v in dim if v["valid_from"] <= ts < v["valid_to"]}),
        ))
    got = _sorted(tuple(r) for r in star.stage_fact_reconciliation(spark, folder).collect())
    assert got == _sorted(expected)


@pytest.fixture(scope="module")
def typed_records(case):
    folder, _, _ = case
    recs = sorted(M.records(M.read_lines(folder)), key=M.record_order)
    return [r | M.typed(r) for r in recs]


def test_typed_projection_labels_and_fingerprints(spark, case, typed_records):
    folder, _, _ = case
    def key(r):
        return r["filename"], r["line_no"], r["element"]

    want_typed = _sorted((*key(r), r["id"], *[r[f] for f in M.TRACKED], r["stolen"], r["date_stolen"],
                          r["stolen_location"], r["location_found"]) for r in typed_records)
    assert _sorted(tuple(r) for r in landing.json_project_typed(spark, folder).collect()) == want_typed
    want_facts = _sorted((*key(r), "stolen" if r["stolen"] is True else "found",
                          r["stolen_location"] if r["stolen"] is True else r["location_found"]) for r in typed_records)
    assert _sorted(tuple(r) for r in landing.fact_classify(spark, folder).collect()) == want_facts
    want_hash = _sorted((*key(r), M.fingerprint([r["id"], *[r[f] for f in M.TRACKED]])) for r in typed_records)
    assert _sorted(tuple(r) for r in landing.row_fingerprint(spark, folder).collect()) == want_hash
    want_sk = _sorted((*key(r), i) for i, r in enumerate(typed_records, start=1))
    assert _sorted(tuple(r) for r in landing.surrogate_keys(spark, folder).collect()) == want_sk


def test_field_profile(spark, case, typed_records):
    folder, _, _ = case
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}
    batches = collections.defaultdict(list)
    for r in typed_records:
        for name, value in r["raw"].items():
            batches[name, kinds[type(value)]].append(r["batch_id"])
    want = _sorted((*k, len(b), min(b), max(b)) for k, b in batches.items())
    assert _sorted(tuple(r) for r in landing.landed_field_profile(spark, folder).collect()) == want


def test_hot_keys_and_name_variants(spark, case, typed_records):
    folder, _, _ = case
    per_key = collections.Counter(r["id"] for r in typed_records)
    total = sum(per_key.values())
    top = sorted(((-n, k) for k, n in per_key.items() if k is not None))[:10]
    want = [(i, k, -n, -n / total) for i, (n, k) in enumerate(top, start=1)]
    got = sorted(tuple(r) for r in landing.hot_key_skew_report(spark, folder).collect())
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all(abs(g[3] - w[3]) < 1e-12 for g, w in zip(got, want))
    names = collections.Counter(r["manufacturer_name"] for r in typed_records if r["manufacturer_name"] is not None)
    by_norm = collections.defaultdict(list)
    for name in names:
        by_norm[_norm(name)].append(name)
    want_variants = _sorted((n, v, names[v]) for n, vs in by_norm.items() if len(vs) > 1 for v in vs)
    assert _sorted(tuple(r) for r in landing.manufacturer_name_variants(spark, folder).collect()) == want_variants


def test_legacy_vs_new(spark, case):
    folder, dim, _ = case
    import pyarrow.parquet as pq

    old = collections.defaultdict(list)
    for r in pq.read_table(f"{folder}/bike_versions.parquet").to_pylist():
        if r["id"] is not None:
            old[r["id"]].append(r)
    old_state = {}
    for k, vs in old.items():
        best = max(vs, key=lambda v: (v["isActive"], v["valid_from"], v["surrogateId"]))
        old_state[k] = tuple(best[f] for f in M.TRACKED)
    new_state = {v["id"]: tuple(v[f] for f in M.TRACKED) for v in dim if v["isActive"]}
    want = []
    for k in set(old_state) | set(new_state):
        if k not in new_state:
            want.append((k, "only_old"))
        elif k not in old_state:
            want.append((k, "only_new"))
        else:
            want.append((k, "same" if old_state[k] == new_state[k] else "different"))
    assert sorted(tuple(r) for r in star.legacy_vs_new_reconciliation(spark, folder).collect()) == sorted(want)
