"""The owner dimension, versioned from daily full extracts.

Each extract is meant to list every registered owner once; within one
extract the row with the greatest ``sugid`` stands for an id. Owners missing
from an extract stay active (a full extract does not delete), and a move back
to an earlier postcode is a new version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.operators import scd2
from starload.operators.scd2 import OWNER_SPEC
from starload.sources.refreshed import RefreshedTable

EXTRACT_COLUMNS = ["sugid", "snapshot_date", "id", "name", "postcode"]
# Classes of an owner between two consecutive extracts.
CLASSES = ("new", "absent", "changed", "unchanged")


def latest_rows(snapshots: DataFrame) -> DataFrame:
    """Per (snapshot_date, id) the row with the greatest sugid, all five columns."""
    picked = snapshots.groupBy("snapshot_date", "id").agg(
        F.max_by(F.struct(*EXTRACT_COLUMNS), F.col("sugid")).alias("r")
    )
    return picked.select("r.*")


def extract_dates(snapshots: DataFrame) -> list[dt.date]:
    """The extract days in order (one small row per extract)."""
    return [r[0] for r in snapshots.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]


def extract(snapshots: DataFrame, day: dt.date) -> DataFrame:
    return snapshots.filter(F.col("snapshot_date") == F.lit(day))


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def with_batch(snapshots: DataFrame) -> DataFrame:
    """Add batch columns: day number of the extract and its midnight as the load time."""
    return snapshots.withColumns({
        "batch_no": F.datediff(F.col("snapshot_date"), F.lit(dt.date(1970, 1, 1))).cast("long"),
        "batch_ts": F.col("snapshot_date").cast("timestamp_ntz"),
    })


def first_two(snapshots: DataFrame) -> tuple[DataFrame, DataFrame, dt.datetime, dt.datetime]:
    """(E1, E2, T1, T2): the two earliest extracts, one row per id, and their load times."""
    days = extract_dates(snapshots)
    e1 = latest_rows(extract(snapshots, days[0]))
    e2 = latest_rows(extract(snapshots, days[1]))
    return e1, e2, midnight(days[0]), midnight(days[1])


def load_all(snapshots: DataFrame, insert_new: bool = True) -> DataFrame:
    """Version all extracts in date order.

    With ``insert_new=False`` only owners of the first extract are ever
    versioned; later newcomers are ignored.
    """
    batched = with_batch(snapshots)
    if insert_new:
        return scd2.backfill(batched, OWNER_SPEC, "batch_no", "batch_ts")
    first_day = extract_dates(snapshots)[0]
    first = scd2.initial_load(extract(snapshots, first_day), OWNER_SPEC, midnight(first_day))
    later = batched.filter(F.col("snapshot_date") > F.lit(first_day))
    spec = scd2.Scd2Spec(**{**OWNER_SPEC.__dict__, "insert_new": False})
    return scd2.backfill(later, spec, "batch_no", "batch_ts", base=first)


def moves(dim: DataFrame) -> DataFrame:
    """Versions whose postcode differs from the previous version's: userId, old, new, moved_at."""
    w = Window.partitionBy("userId").orderBy("valid_from")
    prev = dim.withColumn("old_postcode", F.lag("postcode").over(w)).withColumn("_n", F.row_number().over(w))
    return prev.filter((F.col("_n") > 1) & ~F.col("postcode").eqNullSafe(F.col("old_postcode"))).select(
        "userId", "old_postcode", F.col("postcode").alias("new_postcode"), F.col("valid_from").alias("moved_at")
    )


def diff_extracts(snapshots: DataFrame) -> DataFrame:
    """Per later extract: owners new, absent, changed and unchanged versus the previous one."""
    rows = latest_rows(snapshots)
    days = rows.select("snapshot_date").distinct()
    # One row per extract day; ordering it needs no partitioning.
    ordered = days.withColumn("prev_date", F.lag("snapshot_date").over(Window.orderBy("snapshot_date")))
    pairs = F.broadcast(ordered.filter(F.col("prev_date").isNotNull()))
    later = rows.join(pairs, "snapshot_date").select(
        "snapshot_date", "prev_date", "id", F.struct("name", "postcode").alias("now")
    )
    earlier = rows.join(pairs.withColumnRenamed("snapshot_date", "next_date").withColumnRenamed("prev_date", "snapshot_date"),
                        "snapshot_date").select(
        F.col("next_date").alias("snapshot_date"), "id", F.struct("name", "postcode").alias("before")
    )
    both = later.join(earlier, ["snapshot_date", "id"], "full")
    cls = (
        F.when(F.col("before").isNull(), F.lit("new"))
        .when(F.col("now").isNull(), F.lit("absent"))
        .when(F.col("now") == F.col("before"), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    counts = both.groupBy("snapshot_date", cls.alias("class")).agg(F.count("*").alias("owners"))
    # Every later extract gets all four classes, listed in place rather than joined.
    grid = pairs.select("snapshot_date", F.explode(F.array(*[F.lit(c) for c in CLASSES])).alias("class"))
    return grid.join(counts, ["snapshot_date", "class"], "left").select(
        "snapshot_date", "class", F.coalesce("owners", F.lit(0)).alias("owners")
    )


def validate(snapshots: DataFrame) -> DataFrame:
    """Per extract: rows, owners, repeated ids, padded names, lower-case postcodes, new and missing owners."""
    per_day = snapshots.groupBy("snapshot_date").agg(
        F.count("*").alias("rows"),
        F.count_distinct("id").alias("owners"),
        F.count_if(F.col("name") != F.trim(F.col("name"), F.lit(" \t\n\r"))).alias("padded_names"),
        F.count_if(F.regexp_like(F.col("postcode"), F.lit(r"\p{Ll}"))).alias("lower_postcodes"),
    )
    per_id_day = snapshots.groupBy("snapshot_date", "id").agg(F.count("*").alias("n"))
    repeated = per_id_day.groupBy("snapshot_date").agg(F.count_if(F.col("n") > 1).alias("repeated_ids"))
    first_seen = per_id_day.groupBy("id").agg(F.min("snapshot_date").alias("snapshot_date")).groupBy("snapshot_date").agg(
        F.count("*").alias("new_owners")
    )
    days = per_day.select("snapshot_date")
    ordered = F.broadcast(days.withColumn("prev_date", F.lag("snapshot_date").over(Window.orderBy("snapshot_date"))))
    present = per_id_day.select("snapshot_date", "id")
    prev_ids = present.join(ordered.filter(F.col("prev_date").isNotNull()).withColumnRenamed("snapshot_date", "day")
                            .withColumnRenamed("prev_date", "snapshot_date"), "snapshot_date").select(
        F.col("day").alias("snapshot_date"), "id"
    )
    missing = prev_ids.join(present, ["snapshot_date", "id"], "left_anti").groupBy("snapshot_date").agg(
        F.count("*").alias("missing_owners")
    )
    out = per_day.join(repeated, "snapshot_date", "left").join(first_seen, "snapshot_date", "left").join(
        missing, "snapshot_date", "left"
    )
    return out.select(
        "snapshot_date", "rows", "owners", F.coalesce("repeated_ids", F.lit(0)).alias("repeated_ids"),
        "padded_names", "lower_postcodes", F.coalesce("new_owners", F.lit(0)).alias("new_owners"),
        F.coalesce("missing_owners", F.lit(0)).alias("missing_owners"),
    )


# ----- jobs: each takes (spark, folder) and reads ``owner_snapshots`` from the folder -------


def _snapshots(spark, folder: str) -> DataFrame:
    from starload.session import use_utc
    from starload.sources.tables import read_table

    use_utc(spark)
    return read_table(spark, folder, "owner_snapshots").select(*EXTRACT_COLUMNS)


def _first_load(spark, folder: str):
    """(D1, E2 one row per id, T2): the first-load dimension and the second extract."""
    e1, e2, t1, t2 = first_two(_snapshots(spark, folder))
    return scd2.initial_load(e1, OWNER_SPEC, t1), e2, t2


def _hashed(extract_rows: DataFrame) -> DataFrame:
    return scd2.with_hash(extract_rows, OWNER_SPEC)


def scd2_initial_load(spark, folder: str) -> DataFrame:
    """Every owner of the earliest extract as one active version, keys dense in id order."""
    snapshots = _snapshots(spark, folder)
    day = extract_dates(snapshots)[0]
    return scd2.initial_load(latest_rows(extract(snapshots, day)), OWNER_SPEC, midnight(day))


def changed_extract_rows(d1: DataFrame, e2: DataFrame) -> DataFrame:
    """Rows of ``e2`` (five extract columns) whose id's active version has another hash."""
    current = scd2.active(d1, OWNER_SPEC).select(F.col("userId").alias("id"), F.col("userHash").alias("_dim_hash"))
    return _hashed(e2).join(current, "id").filter(F.col("userHash") != F.col("_dim_hash")).select(*EXTRACT_COLUMNS)


def scd2_changed_rows(spark, folder: str) -> DataFrame:
    """Owners of the second extract whose active version differs (new ids excluded)."""
    d1, e2, _ = _first_load(spark, folder)
    return changed_extract_rows(d1, e2)


def scd2_expire(spark, folder: str) -> DataFrame:
    """The first-load dimension with the active versions of changed owners closed."""
    d1, e2, t2 = _first_load(spark, folder)
    return scd2.expire(d1, changed_extract_rows(d1, e2), OWNER_SPEC, t2)


def scd2_insert_versions(spark, folder: str) -> DataFrame:
    """New active versions for changed and new owners of the second extract."""
    d1, e2, t2 = _first_load(spark, folder)
    return scd2.new_versions(scd2.latest_per_key(e2, OWNER_SPEC), d1, OWNER_SPEC, t2)


def scd2_insert_changed_only(spark, folder: str) -> DataFrame:
    """New active versions for changed owners only; newcomers are ignored."""
    d1, e2, t2 = _first_load(spark, folder)
    spec = scd2.Scd2Spec(**{**OWNER_SPEC.__dict__, "insert_new": False})
    return scd2.new_versions(scd2.latest_per_key(e2, spec), d1, spec, t2)


def scd2_apply(spark, folder: str) -> DataFrame:
    """The second extract applied to the first-load dimension: expired plus inserted versions."""
    d1, e2, t2 = _first_load(spark, folder)
    return scd2.apply(d1, e2, OWNER_SPEC, t2)


def join_stage_dimension(spark, folder: str) -> DataFrame:
    """Each second-extract owner with its active version's key and hash (NULL without one)."""
    d1, e2, _ = _first_load(spark, folder)
    current = scd2.active(d1, OWNER_SPEC).select(
        F.col("userId").alias("id"), F.col("sugId").alias("dim_sugId"), F.col("userHash").alias("dim_hash")
    )
    return _hashed(e2).join(current, "id", "left").select(
        "id", F.col("userHash").alias("new_hash"), "dim_sugId", "dim_hash"
    )


def join_semi_changed(spark, folder: str) -> DataFrame:
    """First-load dimension rows of the owners that changed in the second extract."""
    d1, e2, _ = _first_load(spark, folder)
    changed = changed_extract_rows(d1, e2).select(F.col("id").alias("userId"))
    return d1.join(changed, "userId", "left_semi").select(*OWNER_SPEC.columns)


def join_anti_new(spark, folder: str) -> DataFrame:
    """Second-extract owners the first-load dimension has never seen."""
    d1, e2, _ = _first_load(spark, folder)
    return e2.join(d1.select(F.col("userId").alias("id")), "id", "left_anti").select(*EXTRACT_COLUMNS)


def refresh_in_turn(spark, snapshots: DataFrame, path: str) -> DataFrame:
    """Refresh the extract table with each daily extract in date order; return the table afterwards.

    The extracts are first written once partitioned by day, so each refresh
    reads only its own day.
    """
    from starload.session import work_dir

    by_day = work_dir(spark, "extracts-by-day")
    snapshots.write.partitionBy("snapshot_date").parquet(by_day)
    source, table = spark.read.parquet(by_day), RefreshedTable(spark, path)
    for day in extract_dates(source):
        table.refresh(source.filter(F.col("snapshot_date") == F.lit(day)).select(*EXTRACT_COLUMNS))
    return table.read().select(*EXTRACT_COLUMNS)


def table_full_refresh(spark, folder: str) -> DataFrame:
    """The owner extract table after refreshing it with every daily extract in turn."""
    from starload.session import work_dir

    return refresh_in_turn(spark, _snapshots(spark, folder), work_dir(spark, "owner-extract"))


def load_with_snapshots(spark, snapshots: DataFrame, root: str, insert_new: bool = True) -> DataFrame:
    """Version all extracts, keeping the extract table and one dimension snapshot per extract.

    Writes ``root/extract`` (refreshed with each extract in turn) and
    ``root/dim/snapshot_date=D`` (the dimension after extract D) and returns
    the dimension after the last extract, read back.
    """
    from starload.session import materialize

    refresh_in_turn(spark, snapshots, f"{root}/extract")
    dim = materialize(load_all(snapshots, insert_new=insert_new))
    days = extract_dates(snapshots)
    points = [(d, midnight(d)) for d in days]
    scd2.snapshots_at(dim, OWNER_SPEC, points, "snapshot_date", "date").write.mode("overwrite").partitionBy(
        "snapshot_date").parquet(f"{root}/dim")
    saved = spark.read.parquet(f"{root}/dim").filter(F.col("snapshot_date") == F.lit(days[-1]))
    return saved.select(*OWNER_SPEC.columns)


def owner_dim_load(spark, folder: str) -> DataFrame:
    """The owner dimension over all extracts, new owners inserted, one saved snapshot per extract."""
    from starload.session import work_dir

    return load_with_snapshots(spark, _snapshots(spark, folder), work_dir(spark, "owner-dim"))


def owner_dim_walkthrough(spark, folder: str) -> DataFrame:
    """The owner dimension when only owners of the first extract are ever versioned."""
    return load_all(_snapshots(spark, folder), insert_new=False)


def owner_moves(spark, folder: str) -> DataFrame:
    """Postcode changes between consecutive versions of each owner."""
    return moves(load_all(_snapshots(spark, folder)))


def snapshot_diff(spark, folder: str) -> DataFrame:
    """New, absent, changed and unchanged owners between consecutive extracts."""
    return diff_extracts(_snapshots(spark, folder))


def owner_snapshot_validation(spark, folder: str) -> DataFrame:
    """Fault counts of each daily extract."""
    return validate(_snapshots(spark, folder))


# ----- the same results stated in SQL, for DuckDB with the tables as views under their names ----
# Written with window functions over whole extracts, independent of the join-based operators.

_OWNER_HASH = "md5(to_json([id, name, postcode])::VARCHAR)"
_OPEN_END_SQL = "TIMESTAMP '9999-02-20 00:00:00'"
_FIRST_TWO_EXTRACTS_SQL = f"""
e AS (SELECT * FROM owner_snapshots QUALIFY row_number() OVER (PARTITION BY snapshot_date, id ORDER BY sugid DESC) = 1),
days AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n FROM (SELECT DISTINCT snapshot_date FROM owner_snapshots)),
e1 AS (SELECT e.* FROM e JOIN days USING (snapshot_date) WHERE n = 1),
e2 AS (SELECT e.* FROM e JOIN days USING (snapshot_date) WHERE n = 2),
t2 AS (SELECT CAST(snapshot_date AS TIMESTAMP) AS t FROM days WHERE n = 2),
d1 AS (SELECT row_number() OVER (ORDER BY id) AS sugId, id AS userId, name, postcode,
              CAST(snapshot_date AS TIMESTAMP) AS valid_from, {_OPEN_END_SQL} AS valid_to, true AS isActive,
              {_OWNER_HASH} AS userHash FROM e1),
h2 AS (SELECT e2.*, {_OWNER_HASH} AS h FROM e2),
changed AS (SELECT h2.sugid, h2.snapshot_date, h2.id, h2.name, h2.postcode
            FROM h2 JOIN d1 ON d1.userId = h2.id AND d1.isActive WHERE d1.userHash <> h2.h)"""

FIRST_LOAD_SQL = f"WITH {_FIRST_TWO_EXTRACTS_SQL} SELECT * FROM d1"
CHANGED_OWNERS_SQL = f"WITH {_FIRST_TWO_EXTRACTS_SQL} SELECT * FROM changed"
_EXPIRED_SQL = """SELECT sugId, userId, name, postcode, valid_from,
       CASE WHEN isActive AND userId IN (SELECT id FROM changed) THEN (SELECT t FROM t2) ELSE valid_to END AS valid_to,
       CASE WHEN isActive AND userId IN (SELECT id FROM changed) THEN false ELSE isActive END AS isActive,
       userHash FROM d1"""
EXPIRED_VERSIONS_SQL = f"WITH {_FIRST_TWO_EXTRACTS_SQL} {_EXPIRED_SQL}"


def _inserted_sql(join: str, where: str) -> str:
    return f"""SELECT (SELECT max(sugId) FROM d1) + row_number() OVER (ORDER BY h2.id) AS sugId, h2.id AS userId,
       h2.name, h2.postcode, (SELECT t FROM t2) AS valid_from, {_OPEN_END_SQL} AS valid_to, true AS isActive,
       h2.h AS userHash
FROM h2 {join} d1 ON d1.userId = h2.id AND d1.isActive WHERE {where}"""


INSERTED_VERSIONS_SQL = f"WITH {_FIRST_TWO_EXTRACTS_SQL} " + _inserted_sql(
    "LEFT JOIN", "d1.userId IS NULL OR d1.userHash <> h2.h")
INSERTED_CHANGED_ONLY_SQL = f"WITH {_FIRST_TWO_EXTRACTS_SQL} " + _inserted_sql("JOIN", "d1.userHash <> h2.h")
APPLIED_EXTRACT_SQL = (f"WITH {_FIRST_TWO_EXTRACTS_SQL} {_EXPIRED_SQL} UNION ALL "
                       + _inserted_sql("LEFT JOIN", "d1.userId IS NULL OR d1.userHash <> h2.h"))
EXTRACT_TO_ACTIVE_SQL = f"""WITH {_FIRST_TWO_EXTRACTS_SQL}
SELECT h2.id, h2.h AS new_hash, d1.sugId AS dim_sugId, d1.userHash AS dim_hash
FROM h2 LEFT JOIN d1 ON d1.userId = h2.id AND d1.isActive"""
VERSIONS_OF_CHANGED_SQL = f"WITH {_FIRST_TWO_EXTRACTS_SQL} SELECT * FROM d1 WHERE userId IN (SELECT id FROM changed)"
UNSEEN_OWNERS_SQL = f"""WITH {_FIRST_TWO_EXTRACTS_SQL}
SELECT sugid, snapshot_date, id, name, postcode FROM e2 WHERE id NOT IN (SELECT userId FROM d1)"""
LATEST_EXTRACT_SQL = """SELECT sugid, snapshot_date, id, name, postcode FROM owner_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM owner_snapshots)"""


def _history_sql(first_extract_only: bool) -> str:
    keep = "WHERE id IN (SELECT id FROM e WHERE snapshot_date = (SELECT min(snapshot_date) FROM e))" \
        if first_extract_only else ""
    return f"""WITH e AS (SELECT * FROM owner_snapshots
           QUALIFY row_number() OVER (PARTITION BY snapshot_date, id ORDER BY sugid DESC) = 1),
h AS (SELECT *, {_OWNER_HASH} AS userHash FROM e {keep}),
kept AS (SELECT * FROM h QUALIFY lag(userHash) OVER (PARTITION BY id ORDER BY snapshot_date) IS DISTINCT FROM userHash)
SELECT row_number() OVER (ORDER BY snapshot_date, id) AS sugId, id AS userId, name, postcode,
       CAST(snapshot_date AS TIMESTAMP) AS valid_from,
       coalesce(CAST(lead(snapshot_date) OVER (PARTITION BY id ORDER BY snapshot_date) AS TIMESTAMP), {_OPEN_END_SQL}) AS valid_to,
       lead(snapshot_date) OVER (PARTITION BY id ORDER BY snapshot_date) IS NULL AS isActive, userHash
FROM kept"""


OWNER_HISTORY_SQL = _history_sql(False)
FIRST_OWNERS_HISTORY_SQL = _history_sql(True)
POSTCODE_MOVES_SQL = f"""WITH dim AS ({OWNER_HISTORY_SQL}),
p AS (SELECT userId, lag(postcode) OVER (PARTITION BY userId ORDER BY valid_from) AS old_postcode,
             postcode AS new_postcode, valid_from AS moved_at,
             row_number() OVER (PARTITION BY userId ORDER BY valid_from) AS n FROM dim)
SELECT userId, old_postcode, new_postcode, moved_at FROM p WHERE n > 1 AND old_postcode IS DISTINCT FROM new_postcode"""
EXTRACT_DIFF_SQL = """WITH e AS (SELECT * FROM owner_snapshots
           QUALIFY row_number() OVER (PARTITION BY snapshot_date, id ORDER BY sugid DESC) = 1),
days AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev
         FROM (SELECT DISTINCT snapshot_date FROM owner_snapshots)),
pairs AS (SELECT * FROM days WHERE prev IS NOT NULL),
cur AS (SELECT p.snapshot_date, e.id, e.name, e.postcode FROM pairs p JOIN e ON e.snapshot_date = p.snapshot_date),
old AS (SELECT p.snapshot_date, e.id, e.name, e.postcode FROM pairs p JOIN e ON e.snapshot_date = p.prev),
cls AS (SELECT coalesce(cur.snapshot_date, old.snapshot_date) AS snapshot_date,
               CASE WHEN old.id IS NULL THEN 'new' WHEN cur.id IS NULL THEN 'absent'
                    WHEN cur.name = old.name AND cur.postcode = old.postcode THEN 'unchanged' ELSE 'changed' END AS class
        FROM cur FULL JOIN old ON cur.snapshot_date = old.snapshot_date AND cur.id = old.id),
grid AS (SELECT snapshot_date, class FROM pairs, (VALUES ('new'), ('absent'), ('changed'), ('unchanged')) v(class))
SELECT g.snapshot_date, g.class, count(c.class) AS owners
FROM grid g LEFT JOIN cls c ON c.snapshot_date = g.snapshot_date AND c.class = g.class
GROUP BY g.snapshot_date, g.class"""
EXTRACT_FAULTS_SQL = r"""WITH per_id AS (SELECT snapshot_date, id, count(*) AS n FROM owner_snapshots GROUP BY ALL),
days AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev
         FROM (SELECT DISTINCT snapshot_date FROM owner_snapshots)),
first_seen AS (SELECT id, min(snapshot_date) AS d FROM per_id GROUP BY id),
missing AS (SELECT d.snapshot_date, count(*) AS n FROM days d JOIN per_id p ON p.snapshot_date = d.prev
            WHERE NOT EXISTS (SELECT 1 FROM per_id q WHERE q.snapshot_date = d.snapshot_date AND q.id = p.id)
            GROUP BY d.snapshot_date)
SELECT s.snapshot_date, count(*) AS rows, count(DISTINCT s.id) AS owners,
       (SELECT count(*) FROM per_id p WHERE p.snapshot_date = s.snapshot_date AND p.n > 1) AS repeated_ids,
       count(*) FILTER (WHERE regexp_matches(s.name, '^\s|\s$')) AS padded_names,
       count(*) FILTER (WHERE regexp_matches(s.postcode, '\p{Ll}')) AS lower_postcodes,
       (SELECT count(*) FROM first_seen f WHERE f.d = s.snapshot_date) AS new_owners,
       coalesce((SELECT n FROM missing m WHERE m.snapshot_date = s.snapshot_date), 0) AS missing_owners
FROM owner_snapshots s GROUP BY s.snapshot_date"""
