"""CSV feed ingestion.

Two entry points:

* ``read_csv_files`` reads real CSV files with Spark's CSV reader (header
  row, explicit schema or inference) and normalises the column names.
* ``parse_csv_lines`` parses CSV text already held as rows of
  ``(file_name, line_no, line)``. Every line is parsed on its own with
  native string and array expressions, so the work is a projection spread
  over all partitions; only the per-file audit groups by file.

Line rules: a leading U+FEFF on line 1 and a trailing carriage return are
not content; line 1 is the header, as is any later line whose trimmed fields
equal the header names; blank lines give no row; other lines give a row when
they have exactly the expected number of fields and no unclosed quote, and
are set aside with a reason otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotline.operators.columns import normalize_column_names, normalized_name

# Header of the marketplace listing CSV export, in file order.
LISTING_CSV_HEADER = [
    "Listing Id", "Year", "Make", "Model", "Kilometres", "Body Type", "Engine", "Transmission",
    "Drivetrain", "Exterior Colour", "Interior Colour", "Passengers", "Doors", "Fuel Type", "City",
    "Highway", "Price",
]

# Typed columns of the listing CSV; all others are text.
LISTING_CSV_TYPES = {"Listing_Id": "bigint", "Year": "int", "Passengers": "double", "Price": "double"}

# Commas that sit outside double quotes: an even number of quotes follows them.
# Possessive quantifiers keep each look-ahead linear (no backtracking).
_SPLIT_OUTSIDE_QUOTES = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def read_csv_files(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read CSV files with a header row; infer types only when no schema is given.

    Column names are normalised (outer white space removed, inner spaces to
    underscores) and ``source_file`` holds each row's file base name.
    """
    reader = spark.read.option("header", "true").option("ignoreLeadingWhiteSpace", "false") \
        .option("ignoreTrailingWhiteSpace", "false")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    df = normalize_column_names(reader.csv(path))
    return df.withColumn("source_file", F.regexp_extract(F.input_file_name(), r"([^/]*)$", 1))


def _content(line: Column, line_no: Column) -> Column:
    text = F.regexp_replace(line, "\r$", "")
    return F.when(line_no == 1, F.regexp_replace(text, "^\\x{FEFF}", "")).otherwise(text)


def _unquote(field: Column) -> Column:
    """Enclosing quotes removed and doubled quotes made single."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.rlike('^".*"$'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _typed(text: Column, dtype: str) -> Column:
    if dtype in ("bigint", "int"):
        return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(dtype))
    if dtype == "double":
        return (F.when(text == "NaN", F.lit(float("nan")))
                .when(text.rlike(_DECIMAL_TEXT), text.try_cast("double")))
    return text


def classify_csv_lines(lines: DataFrame, header: Sequence[str] = LISTING_CSV_HEADER) -> DataFrame:
    """Add ``kind`` ('header', 'blank', 'data' or 'rejected'), ``reason`` and the raw ``fields``.

    ``fields`` are the line's fields split on commas outside quotes, still
    quoted; ``field_value`` unquotes one.
    """
    n = len(header)
    text = _content(F.col("line"), F.col("line_no"))
    df = lines.withColumn("__text", text)
    quotes = F.length("__text") - F.length(F.replace(F.col("__text"), F.lit('"'), F.lit("")))
    # The split goes through a one-element generator so it is evaluated once
    # per line; as a plain projection the optimizer would inline it into every
    # one of the field extractions that follow.
    df = df.select("*", F.explode(F.array(F.split(F.col("__text"), _SPLIT_OUTSIDE_QUOTES, -1))).alias("fields"))
    df = df.withColumn("__unclosed", (quotes % 2) == 1)
    header_arr = F.array(*[F.lit(h) for h in header])
    well_formed = ~F.col("__unclosed") & (F.size("fields") == n)
    is_header = (F.col("line_no") == 1) | (well_formed & (
        F.transform("fields", lambda f: F.trim(_unquote(f))) == header_arr))
    kind = (F.when(is_header, F.lit("header"))
            .when(F.col("__text") == "", F.lit("blank"))
            .when(well_formed, F.lit("data"))
            .otherwise(F.lit("rejected")))
    reason = (F.when(F.col("__unclosed"), F.lit("unclosed_quote"))
              .otherwise(F.concat(F.lit("field_count_"), F.size("fields").cast("string"))))
    df = df.withColumn("kind", kind)
    return df.withColumn("reason", F.when(F.col("kind") == "rejected", reason)).drop("__text", "__unclosed")


def field_value(fields: Column, i: int) -> Column:
    """Field ``i`` unquoted; an empty field is NULL."""
    return F.nullif(_unquote(F.get(fields, F.lit(i))), F.lit(""))


def parse_csv_lines(lines: DataFrame, header: Sequence[str] = LISTING_CSV_HEADER,
                    types: dict[str, str] | None = None) -> DataFrame:
    """Typed rows from data lines: ``source_file``, ``line_no`` and one column per header name."""
    types = LISTING_CSV_TYPES if types is None else types
    names = [normalized_name(h) for h in header]
    data = classify_csv_lines(lines, header).filter(F.col("kind") == "data")
    cols = [_typed(field_value(F.col("fields"), i), types.get(name, "string")).alias(name)
            for i, name in enumerate(names)]
    return data.select(F.col("file_name").alias("source_file"), F.col("line_no").cast("bigint"), *cols)


def rejected_csv_lines(lines: DataFrame, header: Sequence[str] = LISTING_CSV_HEADER) -> DataFrame:
    """Lines that are neither header, blank nor a row, with file name, line number, text and reason."""
    out = classify_csv_lines(lines, header).filter(F.col("kind") == "rejected")
    return out.select("file_name", F.col("line_no").cast("bigint"), "line", "reason")


def csv_line_audit(lines: DataFrame, header: Sequence[str] = LISTING_CSV_HEADER) -> DataFrame:
    """Per file: lines, header lines, blank lines, data rows and rejected lines (they sum to lines)."""
    k = F.col("kind")
    return classify_csv_lines(lines, header).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(k == "header").alias("header_lines"),
        F.count_if(k == "blank").alias("blank_lines"),
        F.count_if(k == "data").alias("data_rows"),
        F.count_if(k == "rejected").alias("rejected_lines"),
    )
