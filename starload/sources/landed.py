"""Landed NDJSON lines: validation, quarantine and record extraction.

A landed file arrives as rows ``(batch_id, filename, line_no, landed_at, url,
line)``, one per line of text. The rules:

* a file landed twice repeats every row exactly; such copies count once,
* blank and white-space-only lines are skipped,
* any other line must be a JSON object, or an array of objects, with no key
  repeated in any object; a file holding one bad line is rejected whole and
  its bad lines are quarantined with a reason,
* every object line and every element of an array line is one record,
  numbered by ``element`` (1-based within its line).

All steps are DataFrame transformations. File rejection is an aggregation over
the (few) bad lines followed by an anti-join, so a very large file is never
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions import json as J
from starload.session import materialize, save

LINE_KEY = ["filename", "line_no"]
RECORD_KEY = ["filename", "line_no", "element"]
# Typed fields the loader reads from every bike record.
TEXT_FIELDS = ["description", "frame_model", "manufacturer_name", "serial", "stolen_location", "location_found"]
TRACKED = ["description", "frame_model", "manufacturer_name", "serial"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Drop repeated landings: rows equal in (filename, line_no) are copies."""
    return lines.dropDuplicates(LINE_KEY)


def without_copies(lines: DataFrame) -> DataFrame:
    """:func:`distinct_lines` for large tables: only lines of files with repeated rows are shuffled whole, of others just their keys."""
    counted = lines.groupBy(*LINE_KEY).agg(F.count("*").alias("copies"))
    repeated = save(counted.filter("copies > 1").select("filename").distinct())
    copies = distinct_lines(lines.join(repeated, "filename", "left_semi"))
    return lines.join(repeated, "filename", "left_anti").unionByName(copies)


def with_arrival(lines: DataFrame) -> DataFrame:
    """Add ``arrived_at``: when the last row of the line's file landed."""
    arrivals = lines.groupBy("filename").agg(F.max("landed_at").alias("arrived_at"))
    return lines.join(arrivals, "filename")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``parsed`` (variant or NULL) and ``kind`` (see :mod:`starload.functions.json`)."""
    parsed = lines.withColumn("parsed", J.parse("line"))
    return parsed.withColumn("kind", J.line_kind(F.col("line"), F.col("parsed")))


def _is_bad(kind: str = "kind"):
    return F.col(kind).isin(*J.BAD_LINE_REASONS)


def quarantine(classified: DataFrame) -> DataFrame:
    """Every bad line with its reason: filename, line_no, batch_id, reason, line."""
    return classified.filter(_is_bad()).select(
        "filename", "line_no", "batch_id", F.col("kind").alias("reason"), "line"
    )


def rejected_files(classified: DataFrame) -> DataFrame:
    """One row per rejected file: filename, batch_id, first bad line and its reason."""
    first = F.min_by(F.struct("line_no", F.col("kind").alias("reason")), F.col("line_no"))
    return (
        classified.filter(_is_bad())
        .groupBy("filename")
        .agg(F.min("batch_id").alias("batch_id"), first.alias("first_bad"), F.count("*").alias("bad_lines"))
        .select("filename", "batch_id", F.col("first_bad.line_no").alias("first_bad_line"),
                F.col("first_bad.reason").alias("reason"), "bad_lines")
    )


def valid_lines(classified: DataFrame) -> DataFrame:
    """Lines that hold records."""
    return classified.filter(F.col("kind").isin(J.OBJECT, J.ARRAY))


def accepted_lines(classified: DataFrame) -> DataFrame:
    """Valid lines of files without a bad line."""
    bad = rejected_files(classified).select("filename")
    return valid_lines(classified).join(bad, "filename", "left_anti")


def explode_records(valid_lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per record of valid lines: ``element`` is 1-based, ``raw`` the record."""
    keep = keep if keep is not None else ["batch_id", "filename", "line_no", "landed_at", "url"]
    exploded = valid_lines.select(
        *keep, F.posexplode(J.elements(F.col("parsed"), F.col("kind"))).alias("pos", "raw")
    )
    return exploded.select(*keep, (F.col("pos") + 1).cast("int").alias("element"), "raw")


def records(lines: DataFrame) -> DataFrame:
    """Records of accepted files, copies removed: batch_id, filename, line_no, landed_at, url, element, raw."""
    # Copies of a line are equal, so bad files show before copies are dropped: only their names are shuffled for it.
    bad = classify_lines(lines).filter(_is_bad()).select("filename").distinct()
    good = classify_lines(distinct_lines(lines.join(bad, "filename", "left_anti")))
    return explode_records(good.filter(F.col("kind").isin(J.OBJECT, J.ARRAY)))


def typed_fields(records_df: DataFrame, record: str = "raw", more: tuple[str, ...] = ()) -> DataFrame:
    """Add the typed fields the loader uses: id, text attributes and ``more`` of them, stolen, date_stolen."""
    raw = F.col(record)
    cols = {"id": J.key_field(raw, "id")}
    for name in dict.fromkeys([*TEXT_FIELDS, *more]):
        cols[name] = J.text_field(raw, name)
    cols["stolen"] = J.flag_field(raw, "stolen")
    cols["date_stolen"] = J.number_field(raw, "date_stolen")
    return records_df.withColumns(cols)


def typed_records(lines: DataFrame, added: dict[str, Column] | None = None, without: tuple[str, ...] = ()) -> DataFrame:
    """Records of accepted files with their typed fields, copies removed; equals ``typed_fields(records(lines))`` without the documents.

    ``added`` are more columns to take from the document, ``raw``; fields that are not needed can be left out by ``without``.

    Each line is parsed once. Its typed fields, which are much smaller, are written down with a mark for bad lines; then the
    records of rejected files are left out by file name.
    """
    is_record = F.col("kind").isin(J.OBJECT, J.ARRAY)
    found = F.when(is_record, J.elements(F.col("parsed"), F.col("kind"))).when(_is_bad(), F.array(F.lit(None).cast("variant")))
    exploded = classify_lines(lines).select(
        "batch_id", *LINE_KEY, "landed_at", _is_bad().alias("bad"), F.posexplode(found).alias("pos", "raw")
    ).withColumn("element", (F.col("pos") + 1).cast("int"))
    typed = materialize(typed_fields(exploded).withColumns(added or {}).drop("raw", "pos", *without).dropDuplicates(RECORD_KEY))
    rejected = typed.filter("bad").select("filename").distinct()
    return typed.filter("not bad").drop("bad").join(rejected, "filename", "left_anti")


def file_counts(lines: DataFrame) -> DataFrame:
    """Per distinct file: batch_id, lines, blank, invalid, accepted and records it yields.

    ``records`` counts objects plus array elements of valid lines, as if the
    file were accepted.
    """
    return file_counts_classified(classify_lines(distinct_lines(lines)))


def file_counts_classified(classified: DataFrame) -> DataFrame:
    """:func:`file_counts` over lines already de-duplicated and classified."""
    n_records = F.size(J.elements(F.col("parsed"), F.col("kind")))
    per_line = classified.select(
        "filename", "batch_id",
        (F.col("kind") == J.BLANK).cast("long").alias("is_blank"),
        _is_bad().cast("long").alias("is_bad"),
        F.when(F.col("kind").isin(J.OBJECT, J.ARRAY), n_records).otherwise(0).cast("long").alias("n"),
    )
    return per_line.groupBy("filename").agg(
        F.min("batch_id").alias("batch_id"),
        F.count("*").alias("lines"),
        F.sum("is_blank").alias("blank"),
        F.sum("is_bad").alias("invalid"),
        (F.sum("is_bad") == 0).alias("accepted"),
        F.sum("n").alias("records"),
    )
