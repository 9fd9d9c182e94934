"""Readers for the annotator's delimited text output."""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def annotation_csv_schema(header: str, width: int) -> StructType:
    """Header names, widened to ``width`` fields with ``other_<n>`` names."""
    names = next(csv.reader(io.StringIO(header)))
    seen: dict[str, int] = {}
    fields = []
    for name in names + [f"other_{i}" for i in range(1, max(0, width - len(names)) + 1)]:
        clean = name.replace(".", "_").strip() or "unnamed"
        if clean in seen:
            seen[clean] += 1
            clean = f"{clean}_{seen[clean]}"
        else:
            seen[clean] = 0
        fields.append(StructField(clean, StringType()))
    return StructType(fields)


def read_annotation_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load quoted annotation CSV; commas inside quotes stay in their field.

    Data rows may be wider than the header (the annotator appends the input
    line's fields after the last named column), so the schema is as wide as
    the widest row of any file; dots in names such as ``Func.refGene`` become
    ``_``. The header is the first line of the first file by name; lines equal
    to it are dropped wherever they stand.
    """
    lines = spark.read.text(path)
    header = spark.read.text(min(lines.inputFiles())).first()[0]
    data = lines.where(F.col("value") != header)
    unquoted = F.regexp_replace("value", '"[^"]*"', "")
    width = data.agg(F.max(F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1)).first()[0]
    schema = annotation_csv_schema(header, width or 0)
    row = F.from_csv("value", _ddl(schema), {"quote": '"', "escape": '"'})
    return data.select(row.alias("row")).select("row.*")


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{field.name}` STRING" for field in schema.fields)
