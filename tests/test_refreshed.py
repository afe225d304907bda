"""Tables that are replaced whole, and files that several tasks read."""

import pytest

from starload.plans import landing
from starload.sources.refreshed import RefreshedTable


def test_readers_keep_the_old_rows_until_a_refresh_has_finished(spark, tmp_path):
    table = RefreshedTable(spark, f"{tmp_path}/table")
    with pytest.raises(FileNotFoundError):
        table.read()

    def ids():
        return sorted(r[0] for r in table.read().collect())

    for start in (0, 100, 200):
        rows = spark.range(start, start + 9)
        if start:
            table.prepare(rows.filter("id % 2 = 0"))  # breaks off before it is published
            assert ids() == list(range(start - 100, start - 91))
            before = table.read()
            table.refresh(rows)
            assert before.count() == 9  # a reader that began earlier still finds its files
        else:
            table.refresh(rows)
        assert ids() == list(range(start, start + 9))


def test_bad_lines_of_an_export_reject_no_others(spark, tmp_path):
    # A made-up export.
    (tmp_path / "export.json").write_text('{"id": 7}\n\n{bad\n[{"id": "08"}, {"id": null}]\n5\n{"id": 1, "id": 2}\n')
    records, bad = landing.stage_export(spark, str(tmp_path / "export.json"), str(tmp_path / "stage"))
    assert sorted(map(tuple, records.select("line_no", "element", "id").collect())) == [(1, 1, "7"), (4, 1, "8"), (4, 2, None)]
    assert sorted(map(tuple, bad.select("line_no", "reason", "line").collect())) == [
        (3, "unparsable", "{bad"), (5, "not_object", "5"), (6, "repeated_key", '{"id": 1, "id": 2}')
    ]
