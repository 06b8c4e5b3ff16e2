"""Headed delimited-text sources (comma, pipe or any separator; UTF-8 or Latin-1).

Missing values follow the analysis tools the sources were prepared with: the empty
string and the usual missing-value tokens below all read as NULL. Spark's CSV reader
takes only one ``nullValue``, so every column is read as text, the tokens are
mapped to NULL, and types are then inferred the way the analysis expects: a column
whose present values are all integers becomes ``bigint``, all decimal numbers
``double``, anything else stays ``string``. Inference is one distributed aggregate
over the text (one boolean per column and type), not a driver-side loop; pass
``schema`` to skip it. ``all_strings`` keeps every column as text (indicator files
with leading-zero codes are read that way).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell texts read as missing values: the empty string and the common NA spellings.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Names Spark's text readers accept for the encodings the sources use.
ENCODINGS = {"latin1": "ISO-8859-1", "latin-1": "ISO-8859-1", "iso-8859-1": "ISO-8859-1",
             "utf8": "UTF-8", "utf-8": "UTF-8"}


def _raw(spark: SparkSession, path: str, sep: str, encoding: str, multiline: bool) -> DataFrame:
    return (spark.read.option("header", True).option("escape", '"').option("sep", sep)
            .option("encoding", ENCODINGS.get(encoding.lower(), encoding))
            .option("multiLine", multiline).option("inferSchema", False).csv(path))


def _nulled(df: DataFrame, tokens) -> DataFrame:
    tokens = list(tokens)
    return df.select(*[F.when(~F.col(f"`{c}`").isin(tokens), F.col(f"`{c}`")).alias(c) for c in df.columns])


def infer_types(df: DataFrame) -> dict:
    """``{column: 'bigint' | 'double' | 'string'}`` for a table of text columns, from one
    aggregate pass: a type fits when every present value has its shape."""
    checks = []
    for i, c in enumerate(df.columns):
        v = F.col(f"`{c}`")
        checks.append(F.bool_and(v.isNull() | v.rlike(INTEGER_TEXT)).alias(f"i{i}"))
        checks.append(F.bool_and(v.isNull() | v.rlike(DECIMAL_TEXT)).alias(f"d{i}"))
        checks.append(F.count(v).alias(f"n{i}"))
    row = df.agg(*checks).first()
    types = {}
    for i, c in enumerate(df.columns):
        if row[f"n{i}"] == 0:
            types[c] = "string"
        elif row[f"i{i}"]:
            types[c] = "bigint"
        elif row[f"d{i}"]:
            types[c] = "double"
        else:
            types[c] = "string"
    return types


def read_delimited(spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8",
                   schema: T.StructType | None = None, all_strings: bool = False,
                   missing_tokens=MISSING_TOKENS, multiline: bool = False) -> DataFrame:
    """Read headed delimited text at ``path`` (a file or a folder of parts).

    ``multiline`` allows line breaks in quoted values; each file is then read by one task.
    """
    text = _nulled(_raw(spark, path, sep, encoding, multiline), missing_tokens)
    if all_strings:
        return text
    if schema is not None:
        return text.select(*[F.trim(F.col(f"`{f.name}`")).try_cast(f.dataType).alias(f.name)
                             if not isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
                             for f in schema.fields])
    types = infer_types(text)
    return text.select(*[F.col(f"`{c}`") if t == "string" else F.trim(F.col(f"`{c}`")).cast(t).alias(c)
                         for c, t in types.items()])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Comma-separated UTF-8 text with types inferred (or given)."""
    return read_delimited(spark, path, ",", "UTF-8", schema)


def read_csv_latin1(spark: SparkSession, path: str, all_strings: bool = False) -> DataFrame:
    """Comma-separated ISO-8859-1 text; ``all_strings`` keeps codes such as '01001' as text."""
    return read_delimited(spark, path, ",", "ISO-8859-1", all_strings=all_strings)


def read_pipe_delimited(spark: SparkSession, path: str) -> DataFrame:
    """Pipe-separated UTF-8 text (the county adjacency list) with types inferred."""
    return read_delimited(spark, path, "|", "UTF-8")
