"""Decode dump lines into typed article revisions, and set aside lines that are not records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.functions.text import strip_ws
from lexispark.functions.times import parse_instant
from lexispark.profiles import archive_lang, archive_project

LINE_COLUMNS = ["archive", "shard", "line_no"]
QUARANTINE_COLUMNS = [*LINE_COLUMNS, "raw", "error"]
RECORD_COLUMNS = ["archive", "shard", "line_no", "identifier", "name", "modified_at", "html",
                  "lang", "project"]


def with_value(lines: DataFrame, *columns: str) -> DataFrame:
    """``columns``, raw among them, with the one JSON value that raw holds as the variant ``_v``.

    _v is NULL for anything else. The parser stops after the first value, so the text is parsed
    as the first of two elements of an array, the second being its hash: text after the value
    breaks that array. One-element inlines are plan barriers, below which no filter on a decoded
    field can be pushed, so each line is parsed once instead of once per check.
    """
    code = F.xxhash64("raw")
    pair = F.from_json(F.concat(F.lit("["), "raw", F.lit(","), code.cast("string"), F.lit("]")), "variant",
                       {"maxStringLen": str(2**31 - 1)})  # a page may be longer than the parser's default limit
    parsed = lines.select(*columns, F.inline(F.array(F.struct(pair.alias("_pair")))))
    whole = F.try_variant_get("_pair", "$[1]", "bigint") == code
    value = F.when(whole, F.variant_get("_pair", "$[0]", "variant"))
    return parsed.select(*columns, F.inline(F.array(F.struct(value.alias("_v")))))


def decode_lines(lines: DataFrame) -> DataFrame:
    """Attach the decoded record fields and an ``error`` to every line, in one narrow pass.

    A line is a record when it is one JSON object whose ``identifier`` is a JSON integer within
    64 bits, ``name`` and ``date_modified`` are JSON strings, the date names a real instant,
    and ``article_body.html`` is a JSON string. ``error`` names the first failed check and is
    NULL for records. Other fields are ignored.
    """
    parsed = with_value(lines, *LINE_COLUMNS, "raw")
    v = F.col("_v")
    id_t = F.schema_of_variant(F.variant_get(v, "$.identifier", "variant"))
    name_t = F.schema_of_variant(F.variant_get(v, "$.name", "variant"))
    date_t = F.schema_of_variant(F.variant_get(v, "$.date_modified", "variant"))
    html_t = F.schema_of_variant(F.variant_get(v, "$.article_body.html", "variant"))
    date_text = F.try_variant_get(v, "$.date_modified", "string")
    instant = parse_instant(date_text)
    error = (
        F.when(strip_ws("raw") == "", F.lit("blank line"))
        .when(v.isNull(), F.lit("not valid JSON"))
        .when(~F.schema_of_variant(v).startswith("OBJECT"), F.lit("not a JSON object"))
        .when(id_t.isNull() | (id_t == "VOID"), F.lit("identifier missing or null"))
        .when(id_t != "BIGINT", F.lit("identifier is not a 64-bit JSON integer"))
        .when(name_t.isNull() | (name_t == "VOID"), F.lit("name missing or null"))
        .when(name_t != "STRING", F.lit("name is not a JSON string"))
        .when(date_t.isNull() | (date_t == "VOID"), F.lit("date_modified missing or null"))
        .when(date_t != "STRING", F.lit("date_modified is not a JSON string"))
        .when(instant.isNull(), F.lit("date_modified is not a valid instant"))
        .when(html_t.isNull() | (html_t == "VOID"), F.lit("article_body.html missing or null"))
        .when(html_t != "STRING", F.lit("article_body.html is not a JSON string"))
    )
    return parsed.select(
        *LINE_COLUMNS, "raw",
        F.try_variant_get(v, "$.identifier", "bigint").alias("identifier"),
        F.try_variant_get(v, "$.name", "string").alias("name"),
        instant.alias("modified_at"),
        F.try_variant_get(v, "$.article_body.html", "string").alias("html"),
        archive_lang("archive").alias("lang"),
        archive_project("archive").alias("project"),
        error.alias("error"),
    )


def parse_articles(lines: DataFrame) -> DataFrame:
    """Valid article revisions of dump lines; repeated lines give repeated rows."""
    return decode_lines(lines).where(F.col("error").isNull()).select(*RECORD_COLUMNS)


def quarantine_records(lines: DataFrame) -> DataFrame:
    """Every line that is not a valid record, unchanged, with the reason it was set aside."""
    return (decode_lines(lines).where(F.col("error").isNotNull())
            .select(*LINE_COLUMNS, "raw", "error"))


def write_quarantine(failed: DataFrame, path: str, mode: str = "append") -> None:
    """Write quarantined lines in one folder per shard.

    The files hold the shard's name too, since a folder's name doesn't keep every text intact.
    """
    (failed.select(*QUARANTINE_COLUMNS, F.col("shard").alias("shard_folder")).hint("rebalance", "shard_folder")
     .write.mode(mode).partitionBy("shard_folder").parquet(path))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a quarantine table, which may be empty."""
    schema = "archive string, shard string, line_no bigint, raw string, error string"
    return spark.read.schema(schema).parquet(path)


# -- DuckDB statements of the same results, used as test oracles ------------------------------
_DATE_PATTERN = (r"[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?"
                 r"(Z|[+-][0-9]{2}:[0-9]{2})")

# One row per dump line with its decoded fields and whether it is a valid record.
DECODED_LINES_CTE = f"""
decoded AS (
  SELECT archive, shard, line_no, raw,
         TRY_CAST(j->>'$.identifier' AS BIGINT) AS identifier,
         j->>'$.name' AS name,
         TRY_CAST(j->>'$.date_modified' AS TIMESTAMPTZ) AS modified_at,
         j->>'$.article_body.html' AS html,
         regexp_extract(archive, '^(.*?)wik', 1) AS lang,
         CASE WHEN contains(archive, 'wiktionary') THEN 'wiktionary' ELSE 'wiki' END AS project,
         coalesce(json_type(j) = 'OBJECT'
                  AND json_type(j, '$.identifier') IN ('BIGINT', 'UBIGINT')
                  AND TRY_CAST(j->>'$.identifier' AS BIGINT) IS NOT NULL
                  AND json_type(j, '$.name') = 'VARCHAR'
                  AND json_type(j, '$.date_modified') = 'VARCHAR'
                  AND json_type(j, '$.article_body.html') = 'VARCHAR'
                  AND regexp_full_match(j->>'$.date_modified', '{_DATE_PATTERN}')
                  AND TRY_CAST(j->>'$.date_modified' AS TIMESTAMPTZ) IS NOT NULL, false) AS valid
  FROM (SELECT *, CASE WHEN json_valid(raw) THEN raw END AS j FROM dump_lines) AS l)"""

RECORDS_CTE = DECODED_LINES_CTE + """,
records AS (
  SELECT archive, shard, line_no, identifier, name, modified_at, html, lang, project
  FROM decoded WHERE valid)"""

PARSE_ARTICLES_SQL = f"WITH {RECORDS_CTE} SELECT * FROM records"

READ_DUMP_SQL = """
SELECT archive, shard, line_no, raw, CAST(length(raw) AS BIGINT) AS n_chars
FROM dump_lines WHERE contains(shard, '.ndjson')"""

PARSE_MODIFIED_TIMES_SQL = f"""
SELECT j->>'$.date_modified' AS date_text,
       CASE WHEN regexp_full_match(j->>'$.date_modified', '{_DATE_PATTERN}')
            THEN TRY_CAST(j->>'$.date_modified' AS TIMESTAMPTZ) END AS modified_at,
       count(*) AS n_lines
FROM (SELECT CASE WHEN json_valid(raw) THEN raw END AS j FROM dump_lines) AS l
WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.date_modified') = 'VARCHAR'
GROUP BY 1, 2"""

# Full Unicode lower case maps U+0130 to 'i' plus U+0307; DuckDB's lower() gives 'i'.
FILTER_HEADWORDS_SQL = f"""
WITH {RECORDS_CTE}
SELECT archive, shard, line_no, identifier, name FROM records
WHERE project = 'wiktionary'
  AND regexp_full_match(lower(replace(name, chr(304), 'i' || chr(775))), '[a-zùûüÿàâæçéèêëïîôœ''_ -]*')"""
