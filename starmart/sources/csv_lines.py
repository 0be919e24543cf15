"""Store-figure CSV exports, held as one row per line, parsed into typed rows.

Each ``file_name`` is one CSV file whose line 1 is the header
``store_code,kpi_date,footfall,orders,revenue,promo,remark``. Fields are
comma-separated; a field in double quotes may hold commas, and a doubled
quote inside it stands for one quote. ``NA`` or an empty field is NULL. A
trailing carriage return is dropped. A data line with other than seven
fields, broken quoting, or a value not of its column's type is quarantined
with a reason. Parsing uses only built-in expressions (regular expressions
and casts), so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KPI_HEADER = "store_code,kpi_date,footfall,orders,revenue,promo,remark"
KPI_COLUMNS = (
    ("store_code", "string"),
    ("kpi_date", "date"),
    ("footfall", "bigint"),
    ("orders", "bigint"),
    ("revenue", "double"),
    ("promo", "boolean"),
    ("remark", "string"),
)

# One field after its comma: quoted (doubled quotes inside) or unquoted without quotes or
# commas. A comma is put before each line, so the first field has one too. Nothing is ever
# matched a second way, so long fields need no deep stack.
_FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'
FIELD_PATTERN = rf",({_FIELD})"
LINE_PATTERN = rf"^(?:,(?:{_FIELD}))++\z"
INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _typed(text: Column, type_name: str) -> Column:
    """The value of a field's text as ``type_name``, NULL when it does not convert."""
    if type_name == "string":
        return text
    if type_name == "date":
        return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))
    if type_name == "bigint":
        return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
    if type_name == "double":
        return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    if type_name == "boolean":
        return F.when(text == "TRUE", F.lit(True)).when(text == "FALSE", F.lit(False))
    raise ValueError(type_name)


def split_fields(lines: DataFrame) -> DataFrame:
    """Data lines with ``_ok`` (well-formed quoting) and ``_fields`` (raw values or NULL)."""
    body = lines.where(F.col("line_no") > 1).withColumn(
        "_line", F.concat(F.lit(","), F.regexp_replace("line", "\r\\z", ""))
    )
    raw = F.regexp_extract_all(F.col("_line"), F.lit(FIELD_PATTERN), 1)
    fields = F.transform(
        raw,
        lambda f: F.when(f.isin("NA", "", '""'), F.lit(None).cast("string")).otherwise(
            F.when(
                f.startswith('"'),
                F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"'),
            ).otherwise(f)
        ),
    )
    return body.withColumn("_ok", F.col("_line").rlike(LINE_PATTERN)).withColumn("_fields", fields)


def parse_kpi_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) from CSV lines ``file_name, line_no, line``.

    Rows: file_name, line_no and the seven typed columns. Quarantine:
    file_name, line_no, reason and the line.
    """
    split = split_fields(lines)
    n = len(KPI_COLUMNS)
    values = {
        name: _typed(F.element_at("_fields", i + 1), type_name)
        for i, (name, type_name) in enumerate(KPI_COLUMNS)
    }
    bad_value = None
    for i, (name, _) in reversed(list(enumerate(KPI_COLUMNS))):
        text = F.element_at("_fields", i + 1)
        wrong = text.isNotNull() & values[name].isNull()
        reason = F.lit(f"bad {name}")
        bad_value = F.when(wrong, reason) if bad_value is None else F.when(wrong, reason).otherwise(bad_value)
    reason = (
        F.when(~F.col("_ok"), F.lit("bad quoting"))
        .when(F.size("_fields") != n, F.format_string("%d fields", F.size("_fields")))
        .otherwise(bad_value)
    )
    judged = split.withColumn("_reason", reason)
    rows = judged.where(F.col("_reason").isNull()).select(
        "file_name", "line_no", *[values[name].alias(name) for name, _ in KPI_COLUMNS]
    )
    quarantine = judged.where(F.col("_reason").isNotNull()).select(
        "file_name", "line_no", F.col("_reason").alias("reason"), "line"
    )
    return rows, quarantine
