"""CSV reports and the allowlist file.

Reports use the dialect of Python's ``csv`` module, which the audit's readers
expect: comma-separated, a field is quoted only when it holds a comma, a double
quote, CR or LF, inner quotes are doubled, text is written raw with outer spaces
kept, NULL and the empty string are both empty fields, booleans print ``True`` or
``False``, times print as ``2025-01-31 08:05:09.120000+00:00`` and amounts keep
their two decimals.  Lines end with LF, and a report is a folder of part files
(none starting with ``_`` or ``.``), each with the header line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from commitwatch.functions import python_bool_text

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSxxx"

_DIALECT = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timeZone": "UTC",
    # No comment character, so a field starting with '#' is not quoted.
    "comment": "\u0000",
    "encoding": "UTF-8",
}


def write_report_csv(df: DataFrame, path: str, header: list[str], single_file: bool = False,
                     folder_by: str | None = None) -> None:
    """Write ``df`` as a CSV report under ``header`` labels into the new folder ``path``.

    ``path`` must not exist yet (see :mod:`commitwatch.sources.versioned`).  Row
    order within and across part files follows the DataFrame's order.  With
    ``single_file`` the rows are funnelled into one task and one file; use it only
    for reports known to be small.  With ``folder_by``, a header label, each value of
    that column gets a folder of its own, ``label=value``, and its files leave the column out.
    """
    if len(header) != len(df.columns):
        raise ValueError("one header label per column is needed")
    cols = []
    for field, label in zip(df.schema.fields, header):
        col = F.col(f"`{field.name}`")
        if isinstance(field.dataType, BooleanType):
            col = python_bool_text(col)
        cols.append(col.alias(label))
    out = df.select(*cols)
    if single_file:
        out = out.coalesce(1)
    writer = out.write.partitionBy(folder_by) if folder_by else out.write
    writer.options(**_DIALECT).option("header", "true").mode("errorifexists").csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a report folder back with the report's schema (fields by position).

    ``multiLine`` is needed because comments and descriptions may span lines; each
    part file is then parsed by one task, so parallelism comes from the part files.
    Empty fields come back as NULL.
    """
    return (spark.read.schema(schema).options(**_DIALECT)
            .option("header", "true").option("multiLine", "true").option("mode", "FAILFAST")
            .csv(path))


def read_allowlist_csv(spark: SparkSession, path: str) -> DataFrame:
    """Accepted keys of an allowlist file: distinct keys of single-field lines.

    Keys are kept exactly as written -- spaces, case and a leading byte-order mark
    included.  Blank lines give no key, and a line with two fields accepts nothing,
    so malformed lines are dropped instead of truncated to their first field.

    Spark's UTF-8 CSV reader would strip a byte-order mark, so the file is parsed
    as ISO-8859-1 (every byte one character; the CSV syntax is ASCII) and each key
    is decoded back to UTF-8 from its original bytes.
    """
    raw = (spark.read.schema("key STRING")
           .option("header", "false").option("multiLine", "true").option("mode", "DROPMALFORMED")
           .option("quote", '"').option("escape", '"').option("encoding", "ISO-8859-1")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .csv(path))
    keys = raw.select(F.decode(F.encode(F.col("key"), "ISO-8859-1"), "UTF-8").alias("key"))
    return keys.where(F.col("key").isNotNull()).distinct()
