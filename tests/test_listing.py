"""Listings of unknown length from a made-up API that fails now and then."""

import json
import os

import pytest
from pyspark.sql import functions as F

from starload.sources.listing import Extraction, PageFailed


def make_api(folder, sizes, failures):
    """An API with ``sizes[run]`` records, three to a page; ``failures[run, page]`` lists what its first requests get instead."""
    folder, sizes, failures = str(folder), dict(sizes), dict(failures)

    def fetch(url):
        run, page = map(int, url.split("/")[-2:])
        asked = 0
        while True:  # requests are counted in files, as tasks share no memory
            try:
                os.close(os.open(f"{folder}/{run}-{page}-{asked}", os.O_CREAT | os.O_EXCL))
                break
            except FileExistsError:
                asked += 1
        bad = failures.get((run, page), [])
        if asked < len(bad):
            return bad[asked]
        return 200, json.dumps({"bikes": [{"id": i, "text": "a\nb"} for i in range(sizes[run])][3 * page - 3 : 3 * page]})

    return fetch


def requests_of(folder, page):
    return len([name for name in os.listdir(folder) if name.startswith(page)])


def test_failed_pages_are_retried_and_never_end_a_listing(spark, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()
    failures = {(1, 2): [(502, None), (None, None)], (1, 7): [(200, '{"bikes": [')], (2, 1): [(429, None)], (2, 2): [(200, "{}")]}
    fetch = make_api(calls, {1: 100, 2: 3, 3: 0}, failures)
    job = Extraction(spark, "api/{run_id}/{page}", f"{tmp_path}/lake", [1, 2, 3], fetch, first_wave=2, pause=0)
    responses = job.run()
    got = job.land_records().select("run_id", "page", "url", "element", F.to_json("record").alias("r")).collect()
    want = [(r, i // 3 + 1, f"api/{r}/{i // 3 + 1}", i % 3 + 1, json.dumps({"id": i, "text": "a\nb"}, separators=(",", ":"))) for r, n in ((1, 100), (2, 3)) for i in range(n)]
    assert sorted(map(tuple, got)) == want
    assert responses.filter("reason is not null").count() == 4  # page 2 of run 2 lies behind its end
    assert (requests_of(calls, "1-2-"), requests_of(calls, "1-3-")) == (3, 1)


def test_a_page_that_keeps_failing_fails_the_job_until_it_is_mended(spark, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()
    fetch = make_api(calls, {1: 20}, {(1, 4): [(500, None)] * 3})
    with pytest.raises(PageFailed, match=r"\(1, 4\)"):
        Extraction(spark, "api/{run_id}/{page}", f"{tmp_path}/lake", fetch=fetch, attempts=3, pause=0).run()
    job = Extraction(spark, "api/{run_id}/{page}", f"{tmp_path}/lake", fetch=fetch, attempts=3, pause=0)
    job.run()
    assert job.land_records().count() == 20
    assert requests_of(calls, "1-1-") == 1  # what was landed is not requested again
    assert job.run().count() == 7 + 3 and requests_of(calls, "1-1-") == 1
