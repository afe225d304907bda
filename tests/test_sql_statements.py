"""Queries against the same results stated in SQL, run by DuckDB over the same tables."""

import duckdb
import pytest

from table_helpers import table_dir
from starload.plans import landing, legacy, owners

CASES = [
    (owners.scd2_initial_load, owners.FIRST_LOAD_SQL),
    (owners.scd2_changed_rows, owners.CHANGED_OWNERS_SQL),
    (owners.scd2_expire, owners.EXPIRED_VERSIONS_SQL),
    (owners.scd2_insert_versions, owners.INSERTED_VERSIONS_SQL),
    (owners.scd2_insert_changed_only, owners.INSERTED_CHANGED_ONLY_SQL),
    (owners.scd2_apply, owners.APPLIED_EXTRACT_SQL),
    (owners.join_stage_dimension, owners.EXTRACT_TO_ACTIVE_SQL),
    (owners.join_semi_changed, owners.VERSIONS_OF_CHANGED_SQL),
    (owners.join_anti_new, owners.UNSEEN_OWNERS_SQL),
    (owners.table_full_refresh, owners.LATEST_EXTRACT_SQL),
    (owners.owner_dim_load, owners.OWNER_HISTORY_SQL),
    (owners.owner_dim_walkthrough, owners.FIRST_OWNERS_HISTORY_SQL),
    (owners.owner_moves, owners.POSTCODE_MOVES_SQL),
    (owners.snapshot_diff, owners.EXTRACT_DIFF_SQL),
    (owners.owner_snapshot_validation, owners.EXTRACT_FAULTS_SQL),
    (legacy.audit_not_null, legacy.NULL_COUNTS_SQL),
    (legacy.audit_unique, legacy.DUPLICATE_KEYS_SQL),
    (legacy.audit_foreign_keys, legacy.ORPHAN_FACTS_SQL),
    (legacy.audit_version_periods, legacy.BROKEN_PERIODS_SQL),
    (legacy.legacy_dim_repair, legacy.REPAIRED_HISTORY_SQL),
    (landing.late_landing_report, landing.LATE_FILES_SQL),
    (landing.duplicate_landings, landing.REPEATED_LANDINGS_SQL),
]
TABLES = ["landed_lines", "api_pages", "owner_snapshots", "bike_versions", "theft_events"]


def _duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql_statement(spark, folder, query, sql):
    path = table_dir(folder)
    df = query(spark, path)
    expected = _duck(path).sql(sql)
    assert df.columns == expected.columns
    got = sorted((tuple(r) for r in df.collect()), key=repr)
    want = sorted((tuple(r) for r in expected.fetchall()), key=repr)
    assert got == want
