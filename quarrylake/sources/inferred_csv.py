"""Loads of headed CSV files whose columns nobody declared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarrylake.session import RunContext
from quarrylake.sources.ingest import stamp_audit
from quarrylake.sources.readers import read_csv
from quarrylake.sources.sinks import append_staging

WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
NUMBER = r"\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
TRUTH = r"\A(?i:true|false)\z"
SCHEMA_REPORT = "table_name string, column_name string, data_type string, rows bigint, filled bigint"


def _column(name: str):
    return F.col("`" + name.replace("`", "``") + "`")


def infer_types(fields: DataFrame) -> list[tuple[str, str, int, int]]:
    """Per column of text fields (NULL for empty ones): name, type, rows and filled fields.

    A column is ``bigint`` or ``boolean`` only if no field is empty, ``double`` if all filled
    ones are numbers, and otherwise text, as dates and times are. One aggregation sees every field.
    """
    def fits(text):
        whole = text.rlike(WHOLE_NUMBER) & text.try_cast("bigint").isNotNull()
        return [F.count(text), F.count_if(whole), F.count_if(text.rlike(NUMBER)), F.count_if(text.rlike(TRUTH))]

    counts = [F.array(*fits(_column(name))) for name in fields.columns]
    rows, *found = fields.agg(F.count(F.lit(1)), *counts).first()
    report = []
    for name, (filled, whole, numbers, truths) in zip(fields.columns, found):
        kind = "bigint" if whole == rows else "double" if numbers == filled else \
            "boolean" if truths == rows else "string"
        report.append((name, kind, rows, filled))
    return report


def load_inferred_csv(spark: SparkSession, source: str, table: str, path: str, run: RunContext) -> DataFrame:
    """Append the rows of the CSV files at ``source`` to the staging table at ``path``; report their schema.

    The table is created when absent. Fields that no longer fit its columns raise
    :class:`~quarrylake.sources.sinks.SchemaDriftError` and nothing is appended.
    """
    raw = read_csv(spark, source, infer=False)
    fields = raw.select(*[F.nullif(_column(c), F.lit("")).alias(c) for c in raw.columns])
    report = infer_types(fields)
    typed = fields.select(*[_column(name).cast(kind).alias(name) for name, kind, _, _ in report])
    append_staging(spark, stamp_audit(typed, run), path, table, version=run.version)
    return spark.createDataFrame([(table, *row) for row in report], SCHEMA_REPORT)
