"""Line validation, typed fields and fingerprints on small invented rows, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F

from starload.functions.hashing import fingerprint
from starload.sources import landed

T = dt.datetime(2026, 9, 2, 8, 0, 0)


def _lines(spark, rows):
    return spark.createDataFrame(
        [(b, f, n, T, "https://api.example/search?page=1", line) for b, f, n, line in rows],
        "batch_id bigint, filename string, line_no int, landed_at timestamp_ntz, url string, line string",
    )


def test_line_kinds(spark):
    rows = [
        (1, "a", 1, '{"id": 1}'), (1, "a", 2, "   "), (1, "a", 3, ""), (1, "a", 4, '[{"id": 2}, {"id": 3}]'),
        (1, "a", 5, "[]"), (1, "b", 1, "{bad"), (1, "b", 2, "null"), (1, "b", 3, "42"), (1, "b", 4, '"bikes"'),
        (1, "b", 5, '{"id": 1, "id": 2}'), (1, "b", 6, '[{"id": 1}, 7]'), (1, "b", 7, '{"id": 9, "x": {"y": 1, "y": 2}}'),
    ]
    kinds = {(r["filename"], r["line_no"]): r["kind"]
             for r in landed.classify_lines(_lines(spark, rows)).collect()}
    assert kinds == {
        ("a", 1): "object", ("a", 2): "blank", ("a", 3): "blank", ("a", 4): "array", ("a", 5): "array",
        ("b", 1): "unparsable", ("b", 2): "not_object", ("b", 3): "not_object", ("b", 4): "not_object",
        ("b", 5): "repeated_key", ("b", 6): "not_object", ("b", 7): "repeated_key",
    }


def test_file_with_a_bad_line_is_rejected_whole_and_copies_count_once(spark):
    rows = [(1, "good", 1, '{"id": 1}'), (1, "good", 1, '{"id": 1}'), (1, "good", 2, '[{"id": 2}, {"id": 3}]'),
            (1, "bad", 1, '{"id": 4}'), (1, "bad", 2, "{bad")]
    recs = landed.records(_lines(spark, rows)).select("filename", "line_no", "element").collect()
    assert sorted(tuple(r) for r in recs) == [("good", 1, 1), ("good", 2, 1), ("good", 2, 2)]
    counts = {r["filename"]: (r["lines"], r["invalid"], r["accepted"], r["records"])
              for r in landed.file_counts(_lines(spark, rows)).collect()}
    assert counts == {"good": (2, 0, True, 3), "bad": (2, 1, False, 1)}


def test_typed_fields(spark):
    docs = [
        '{"id": 7, "description": "Red\\u00e9 \\ud83d\\udeb2", "stolen": true, "date_stolen": 1700000000}',
        '{"id": "007", "serial": 123, "frame_model": {"b": 1, "a": [1, 2]}, "stolen": "true", "date_stolen": 1.9}',
        '{"id": "7a", "stolen": "TRUE", "date_stolen": "n/a"}',
        '{"id": 1.5, "stolen": false, "manufacturer_name": ""}',
        '{"id": true, "stolen": "false", "description": null}',
        '{"Stolen": true, "date_stolen": 1e30}',
    ]
    lines = _lines(spark, [(1, "f", i + 1, d) for i, d in enumerate(docs)])
    typed = landed.typed_fields(landed.records(lines)).orderBy("line_no").collect()
    assert [r["id"] for r in typed] == ["7", "7", None, None, None, None]
    assert [r["stolen"] for r in typed] == [True, True, None, False, False, None]
    assert [r["date_stolen"] for r in typed] == [1700000000, 1, None, None, None, None]
    assert typed[0]["description"] == "Redé \U0001f6b2"
    assert typed[1]["serial"] == "123"
    assert typed[1]["frame_model"] in ('{"a":[1,2],"b":1}', '{"b":1,"a":[1,2]}')
    assert typed[3]["manufacturer_name"] == ""
    assert typed[4]["description"] is None


def test_fingerprint_is_md5_of_compact_json_array(spark):
    df = spark.createDataFrame([("idA", "nameA", "pA"), ("7", None, ""), ("x", 'q"uote', "ü")], "a string, b string, c string")
    got = [r[0] for r in df.select(fingerprint("a", "b", "c")).collect()]
    assert got[0] == "cae18e3f8a8f9b0ee110ad5b94a3c515"
    import hashlib
    import json
    for (a, b, c), h in zip([("7", None, ""), ("x", 'q"uote', "ü")], got[1:]):
        text = json.dumps([a, b, c], separators=(",", ":"), ensure_ascii=False)
        assert h == hashlib.md5(text.encode("utf-8")).hexdigest()


def test_number_and_digit_string_ids_hash_alike(spark):
    lines = _lines(spark, [(1, "f", 1, '{"id": 7, "serial": "s"}'), (1, "f", 2, '{"id": "7", "serial": "s"}')])
    typed = landed.typed_fields(landed.records(lines))
    hashes = {r[0] for r in typed.select(fingerprint("id", *landed.TRACKED)).collect()}
    assert len(hashes) == 1


def test_epoch_dates(spark):
    from starload.functions.dates import epoch_seconds_to_date

    df = spark.createDataFrame([(0,), (-1,), (1700000000,), (253402300800,), (None,)], "s bigint")
    got = [r[0] for r in df.select(epoch_seconds_to_date(F.col("s"))).collect()]
    assert got == [dt.date(1970, 1, 1), dt.date(1969, 12, 31), dt.date(2023, 11, 14), None, None]


def test_typed_records_equal_typed_fields_of_records(spark):
    at = dt.datetime(2026, 9, 1)
    texts = {"good": ['{"id": 1}', " ", '[{"id": 2, "stolen": true}, {"id": "3"}]', "[]"], "bad": ['{"id": 4}', "[1]"], "null": ["null", "[]"], "blank": [""]}
    lines = spark.createDataFrame(
        [(1, name, n, at, None, line) for name, content in texts.items() for n, line in enumerate(content, 1)],
        "batch_id long, filename string, line_no int, landed_at timestamp_ntz, url string, line string",
    )
    lines = lines.unionByName(lines)  # landed twice
    got = landed.typed_records(lines)
    want = landed.typed_fields(landed.records(lines)).select(got.columns)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert sorted(r["id"] for r in got.collect()) == ["1", "2", "3"]
