"""Delivered CSV files, stored one row per physical line: classify, report and load them.

A file may arrive more than once; only its earliest delivery is read. Each
non-empty line must be an RFC-4180 record with exactly the declared fields;
typed fields must hold valid text for their type. A file with any bad line
is rejected whole. Everything runs as DataFrame operations over the line
table; the only driver-side data are the declared field list (a schema) and
file names of one bounded ingest step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clvforge.schemas import DECLARED_TYPES, struct_from_fields

# One CSV field: fully quoted with doubled inner quotes, or unquoted without quotes or commas.
# Possessive, so that a long field does not deepen the stack.
CSV_FIELD = '(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
# A signed integer, and a plain decimal number with optional minus sign and fraction.
INTEGER_TEXT = "^-?[0-9]+$"
DECIMAL_TEXT = "^-?[0-9]+([.][0-9]+)?$"
# Reasons a typed field fails, by field name; other fields use bad_<name>.
FIELD_REASONS = {"Quantity": "bad_quantity", "UnitPrice": "bad_price"}
MAX_DECLARED_FIELDS = 1000
LINE_TABLE = "data_source"


def declared_fields(specs: DataFrame, table_name: str = LINE_TABLE) -> list[tuple[str, str]]:
    """(field_name, field_type) of one declared table, in position order."""
    rows = (
        specs.filter(F.col("table_name") == table_name)
        .select("position", "field_name", "field_type")
        .distinct()
        .orderBy("position")
        .limit(MAX_DECLARED_FIELDS + 1)
        .collect()
    )
    if not rows or len(rows) > MAX_DECLARED_FIELDS:
        raise ValueError(f"table {table_name!r} has no usable field list")
    positions = [r["position"] for r in rows]
    if len(set(positions)) != len(positions):
        raise ValueError(f"table {table_name!r} declares a position twice")
    return [(r["field_name"], r["field_type"]) for r in rows]


def line_pattern(n_fields: int) -> str:
    return f"^{CSV_FIELD}(?:,{CSV_FIELD}){{{n_fields - 1}}}$"


def first_deliveries(feed: DataFrame) -> DataFrame:
    """Rows of each file's earliest delivery (smallest received_at)."""
    firsts = feed.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    return feed.join(firsts, ["file_name", "received_at"], "left_semi")


def _typed(text, type_name: str):
    key = type_name.upper()
    if key == "INTEGER":
        return F.expr(f"try_cast({text} AS BIGINT)")
    if key == "FLOAT":
        return F.expr(f"try_cast({text} AS DOUBLE)")
    if key == "DATE":
        return F.expr(f"try_cast({text} AS DATE)")
    return F.col(text)


def _field_ok(text: str, type_name: str):
    key = type_name.upper()
    t = F.col(text)
    if key == "INTEGER":
        return t.isNull() | (t.rlike(INTEGER_TEXT) & _typed(text, key).isNotNull())
    if key == "FLOAT":
        return t.isNull() | t.rlike(DECIMAL_TEXT)
    if key == "DATE":
        return t.isNull() | _typed(text, key).isNotNull()
    return F.lit(True)


def classify_lines(lines: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """Non-empty lines with their typed fields and ``reason`` (NULL for a good line).

    reason is the first rule broken: 'field_count' for a line that is not
    exactly len(fields) well-quoted CSV fields, then the typed fields in
    position order ('bad_quantity', 'bad_price', ...).
    """
    for _, type_name in fields:
        if type_name.upper() not in DECLARED_TYPES:
            raise ValueError(f"unknown declared type {type_name!r}")
    texts = T.StructType([T.StructField(f"t{i}", T.StringType()) for i in range(len(fields))])
    parsed = lines.filter(F.col("line") != "").withColumn(
        "_f", F.from_csv("line", texts.simpleString(), {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    )
    cols = parsed.select("*", *[F.col(f"_f.t{i}").alias(f"_t{i}") for i in range(len(fields))]).drop("_f")
    reason = F.when(~F.col("line").rlike(line_pattern(len(fields))), F.lit("field_count"))
    for i, (name, type_name) in enumerate(fields):
        if type_name.upper() != "STRING":
            reason = reason.when(~_field_ok(f"_t{i}", type_name), F.lit(FIELD_REASONS.get(name, f"bad_{name.lower()}")))
    typed = [_typed(f"_t{i}", type_name).alias(name) for i, (name, type_name) in enumerate(fields)]
    keep = [c for c in lines.columns]
    return cols.select(*keep, *typed, reason.alias("reason"))


def bad_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def file_outcomes(classified: DataFrame) -> DataFrame:
    """Per file of the classified lines: data_lines, bad_lines and accepted."""
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("bad_lines"),
    ).withColumn("accepted", F.col("bad_lines") == 0)


def accepted_lines(classified: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """Typed lines of files without a bad line, plus file_name and line_no."""
    rejected = classified.filter(F.col("reason").isNotNull()).select("file_name").distinct()
    names = [n for n, _ in fields]
    return classified.join(rejected, "file_name", "left_anti").select(*names, "file_name", "line_no")


def feed_file_status(feed: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """Per delivered file: deliveries, first arrival, data and bad lines of the first delivery, accepted."""
    per_file = feed.groupBy("file_name").agg(
        F.count_distinct("received_at").alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
    )
    outcomes = file_outcomes(classify_lines(first_deliveries(feed), fields))
    out = per_file.join(outcomes, "file_name", "left")
    return out.select(
        "file_name",
        F.col("deliveries").cast("long"),
        "first_received_at",
        F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
        F.coalesce("bad_lines", F.lit(0)).cast("long").alias("bad_lines"),
        F.coalesce("accepted", F.lit(True)).alias("accepted"),
    )


def loaded_schema(fields: list[tuple[str, str]]) -> T.StructType:
    base = struct_from_fields(fields)
    return T.StructType(base.fields + [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())])


def declared_tables(specs: DataFrame) -> DataFrame:
    """One row per declared column with its Spark SQL type name."""
    spark_type = (
        F.when(F.upper("field_type") == "STRING", "string")
        .when(F.upper("field_type") == "INTEGER", "bigint")
        .when(F.upper("field_type") == "FLOAT", "double")
        .when(F.upper("field_type") == "DATE", "date")
    )
    return specs.select(
        "table_name", F.col("position").cast("long").alias("position"), "field_name", spark_type.alias("spark_type")
    ).distinct()


def declared_schemas(specs: DataFrame) -> dict[str, T.StructType]:
    rows = (
        specs.select("table_name", "position", "field_name", "field_type")
        .distinct()
        .orderBy("table_name", "position")
        .limit(MAX_DECLARED_FIELDS + 1)
        .collect()
    )
    if len(rows) > MAX_DECLARED_FIELDS:
        raise ValueError("field list too long for a schema declaration")
    out: dict[str, list[tuple[str, str]]] = {}
    for r in rows:
        out.setdefault(r["table_name"], []).append((r["field_name"], r["field_type"]))
    return {name: struct_from_fields(fields) for name, fields in out.items()}


def _feed_sql() -> dict[str, str]:
    f = '(?:"(?:[^"]|"")*"|[^",]*)'
    groups = ",".join(f"({f})" for _ in range(8))
    names = ", ".join(f"'f{i}'" for i in range(1, 9))

    def unquote(c: str) -> str:
        return (
            f"CASE WHEN {c} = '' OR {c} = '\"\"' THEN NULL "
            f"WHEN starts_with({c}, '\"') THEN replace({c}[2:-2], '\"\"', '\"') ELSE {c} END"
        )

    classified = f"""
WITH firsts AS (
    SELECT file_name, min(received_at) AS first_at FROM invoice_feed GROUP BY file_name
),
fl AS (
    SELECT d.file_name, d.line_no, d.line
    FROM invoice_feed d JOIN firsts m ON m.file_name = d.file_name AND m.first_at = d.received_at
    WHERE d.line <> ''
),
p AS (
    SELECT *, regexp_full_match(line, '{f}(?:,{f}){{7}}') AS shape_ok,
           regexp_extract(line, '^{groups}$', [{names}]) AS s
    FROM fl
),
u AS (
    SELECT file_name, line_no, line, shape_ok,
           {unquote('s.f1')} AS InvoiceNo, {unquote('s.f2')} AS StockCode, {unquote('s.f3')} AS Description,
           {unquote('s.f4')} AS q_txt, {unquote('s.f5')} AS InvoiceDate, {unquote('s.f6')} AS p_txt,
           {unquote('s.f7')} AS CustomerID, {unquote('s.f8')} AS Country
    FROM p
),
j AS (
    SELECT *,
           CASE WHEN NOT shape_ok THEN 'field_count'
                WHEN q_txt IS NOT NULL AND NOT (regexp_full_match(q_txt, '-?[0-9]+') AND TRY_CAST(q_txt AS BIGINT) IS NOT NULL)
                    THEN 'bad_quantity'
                WHEN p_txt IS NOT NULL AND NOT regexp_full_match(p_txt, '-?[0-9]+([.][0-9]+)?') THEN 'bad_price'
           END AS reason
    FROM u
)
"""
    return {
        "validate": classified + "SELECT file_name, line_no, line, reason FROM j WHERE reason IS NOT NULL",
        "status": classified
        + """,
v AS (SELECT file_name, count(*) AS data_lines, count(reason) AS bad_lines FROM j GROUP BY file_name)
SELECT a.file_name, count(DISTINCT a.received_at)::BIGINT AS deliveries, min(a.received_at) AS first_received_at,
       coalesce(max(v.data_lines), 0)::BIGINT AS data_lines, coalesce(max(v.bad_lines), 0)::BIGINT AS bad_lines,
       coalesce(max(v.bad_lines), 0) = 0 AS accepted
FROM invoice_feed a LEFT JOIN v ON v.file_name = a.file_name
GROUP BY a.file_name
""",
        "ingest": classified
        + """
SELECT InvoiceNo, StockCode, Description, TRY_CAST(q_txt AS BIGINT) AS Quantity, InvoiceDate,
       TRY_CAST(p_txt AS DOUBLE) AS UnitPrice, CustomerID, Country, file_name, line_no
FROM j WHERE file_name NOT IN (SELECT file_name FROM j WHERE reason IS NOT NULL)
""",
    }


# DuckDB statements for the delivered-file checks, written with regular
# expressions instead of a CSV reader: bad lines with their reason, the
# per-file status, and the loaded lines of accepted files.
VALIDATE_INVOICE_FEED_SQL = _feed_sql()["validate"]
FEED_FILE_STATUS_SQL = _feed_sql()["status"]
INGEST_INVOICE_FEED_SQL = _feed_sql()["ingest"]

DECLARED_TABLES_SQL = """
SELECT DISTINCT table_name, position::BIGINT AS position, field_name,
       CASE upper(field_type) WHEN 'STRING' THEN 'string' WHEN 'INTEGER' THEN 'bigint'
            WHEN 'FLOAT' THEN 'double' WHEN 'DATE' THEN 'date' END AS spark_type
FROM field_specs
"""
