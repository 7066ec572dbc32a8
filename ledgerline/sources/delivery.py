"""Parsing delivered CSV lines into typed rows, with a quarantine for bad lines.

Deliveries arrive as text lines with their file name and line number.
Each extract may come as several numbered files (``cust_info_0000.csv``,
``cust_info_0001.csv`` ...), each starting with a header line.  A line is
split on commas outside quoted fields and validated against the extract's
declared schema; lines that cannot be loaded are kept, with their text, as
rejected.  Everything is a row-local projection: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import DELIVERY_EXTRACTS, MAX_TEXT_LENGTH, RAW

#: One field with the comma before it.  Only quotes around a whole field wrap it; others are text.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
#: A delivery file name: folder, extract name, underscore, file number, .csv.
FILE_NAME_PATTERN = r"([^/]+)_[0-9]+\.csv$"
_WHOLE_NUMBER = r"^-?[0-9]+\z"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

LOADED = "loaded"
REJECTED = "rejected"
#: Rejected lines as they are kept.
QUARANTINED_LINES = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
                                  T.StructField("extract", T.StringType()), T.StructField("line", T.StringType())])


def extract_name(file_name: Column) -> Column:
    """The extract a file belongs to: its last path part without ``_<digits>.csv``."""
    name = F.regexp_extract(file_name, FILE_NAME_PATTERN, 1)
    return F.when(name != "", name)


def _strip_trailing_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.substring(line, 1, F.length(line) - 1)).otherwise(line)


def _field(fields: Column, i: int) -> Column:
    """Field ``i`` with wrapping quotes removed (doubled quotes inside become one); empty is NULL."""
    raw = F.try_element_at(fields, F.lit(i + 1))
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.substring(raw, F.lit(2), F.length(raw) - 2)
    value = F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(raw)
    return F.nullif(value, F.lit(""))


def _valid(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        ok = value.rlike(_WHOLE_NUMBER) & value.try_cast(dtype).isNotNull()
    elif isinstance(dtype, T.DateType):
        ok = value.rlike(_DATE_TEXT) & F.try_to_date(value, "yyyy-MM-dd").isNotNull()
    elif isinstance(dtype, T.TimestampNTZType):
        ok = value.rlike(_TIMESTAMP_TEXT) & value.try_cast(dtype).isNotNull()
    else:
        ok = F.length(value) <= MAX_TEXT_LENGTH
    return value.isNull() | F.coalesce(ok, F.lit(False))


def _typed(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return F.try_to_date(value, "yyyy-MM-dd")
    if isinstance(dtype, T.StringType):
        return value
    return value.try_cast(dtype)


def data_lines(lines: DataFrame) -> DataFrame:
    """All lines but line 1 of each file (its header) and those that are empty without one trailing CR."""
    return lines.filter((F.col("line_no") != 1) & (_strip_trailing_cr(F.col("line")) != ""))


def file_digests(lines: DataFrame) -> DataFrame:
    """One row per file of data lines, with a digest that any change of its lines changes."""
    line = F.xxhash64("line_no", "line")
    # the sum tells files apart in which equal lines were repeated, the exclusive or does the rest
    digest = F.concat_ws(":", F.count(F.lit(1)), F.bit_xor(line), F.sum(F.shiftright(line, 32)))
    return lines.groupBy("file_name").agg(digest.alias("digest"))


def split_lines(lines: DataFrame) -> DataFrame:
    """Data lines of each delivery file with their extract and split fields."""
    body = _strip_trailing_cr(F.col("line"))
    return (data_lines(lines)
            .select("file_name", "line_no",
                    extract_name(F.col("file_name")).alias("extract"), "line",
                    F.regexp_extract_all(F.concat(F.lit(","), body), F.lit(FIELD), F.lit(1)).alias("_fields")))


#: Most fields any extract has.
MAX_FIELDS = max(len(RAW[t]) for t in DELIVERY_EXTRACTS.values())
#: Lines as classify_lines returns them.
CLASSIFIED_LINES = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
    + [T.StructField(f"_v{i}", T.StringType()) for i in range(MAX_FIELDS)]
    + [T.StructField("extract", T.StringType()), T.StructField("status", T.StringType())])
#: The files whose lines were loaded.
FILE_DIGESTS = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("digest", T.StringType())])


def _value(i: int) -> Column:
    return F.col(f"_v{i}")


def _rules_hold(extract: str) -> Column:
    schema = RAW[DELIVERY_EXTRACTS[extract]]
    ok = F.col("_n") == len(schema)
    for i, f in enumerate(schema):
        ok = ok & _valid(_value(i), f.dataType)
    return ok


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its extract, status (``loaded`` or ``rejected``) and fields.

    A line loads when its field count equals the extract's column count,
    every integer field is empty or a whole number that fits, every date is
    empty or a valid ``yyyy-mm-dd``, and no text exceeds the declared
    length.  Lines of an unknown extract are rejected.  Fields are unquoted
    once into columns ``_v0``, ``_v1`` ... that the checks and
    :func:`loaded_rows` share.
    """
    split = split_lines(lines)
    # The fields are produced by a generator over a one-element array: later
    # filters cannot be moved below a generator's output, so each line is
    # split and unquoted once rather than once per reference to a field.
    parsed = F.struct(F.size("_fields").alias("_n"),
                      *[_field(F.col("_fields"), i).alias(f"_v{i}") for i in range(MAX_FIELDS)])
    fields = split.select("file_name", "line_no", "extract", "line",
                          F.inline(F.array(parsed)))
    status = None
    for extract in DELIVERY_EXTRACTS:
        cond = (F.col("extract") == extract) & _rules_hold(extract)
        status = F.when(cond, F.lit(LOADED)) if status is None else status.when(cond, F.lit(LOADED))
    return fields.withColumn("status", status.otherwise(F.lit(REJECTED)))


def loaded_rows(classified: DataFrame, extract: str) -> DataFrame:
    """Loaded lines of one extract as typed rows with the extract's column names."""
    schema = RAW[DELIVERY_EXTRACTS[extract]]
    rows = classified.filter((F.col("extract") == extract) & (F.col("status") == LOADED))
    return rows.select("file_name", "line_no", *[
        _typed(_value(i), f.dataType).alias(f.name) for i, f in enumerate(schema)])


def quarantine(classified: DataFrame) -> DataFrame:
    """Rejected lines with their file name, line number, extract and text as delivered."""
    return (classified.filter(F.col("status") == REJECTED)
            .select("file_name", "line_no", "extract", "line"))


def load_report(lines: DataFrame) -> DataFrame:
    """Per delivered file: data lines, lines loaded and lines rejected.

    Every file appears, also one holding only its header or empty lines
    (with zero counts); data lines are all lines but the header and empty ones.
    """
    classified = classify_lines(lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.col("status") == LOADED, F.lit(1))).alias("loaded"),
        F.count(F.when(F.col("status") == REJECTED, F.lit(1))).alias("rejected"))
    files = lines.select("file_name").distinct()
    zero = F.lit(0).cast("long")
    return (files.join(classified, "file_name", "left")
            .select("file_name", extract_name(F.col("file_name")).alias("extract"),
                    *[F.coalesce(F.col(c), zero).alias(c) for c in ["data_lines", "loaded", "rejected"]]))
