"""Parse CSV exports of team logs, whose headers vary between files."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField

from formbook.functions.csv_fields import has_open_quote, split_fields
from formbook.functions.dates import parse_utc_date
from formbook.functions.values import evaluate_once
from formbook.schemas import BOX_SCORE, LOG_KEY

LINES_PER_CHUNK = 2_000

_FILE = ["file_id", "season", "season_type"]


def parse_log_files(log_files: DataFrame) -> DataFrame:
    """Parse each file into one row for its header and one row per non-empty data line.

    ``header`` holds header metadata, ``cells`` holds the known columns as strings, and ``reason``
    is the rejection reason, or null if valid. Lines in a rejected file inherit the file's reason.
    """
    lines = (
        _split_into_chunks(log_files)
        .withColumn("names", split_fields(F.lower("first_line")))
        .withColumn("header", _describe_header(F.col("names"), F.col("is_empty")))
        .select(
            *_FILE,
            "header",
            "offset",
            F.posexplode_outer("lines").alias("position", "line"),
        )
        .withColumn("position", F.col("offset") + F.col("position"))
        .filter((F.col("position") == 0) | (F.col("line") != ""))
        .withColumn("fields", evaluate_once(split_fields(F.col("line"))))
    )
    cells = [
        F.nullif(F.get("fields", F.col("header.places")[name]), F.lit("")).alias(name)
        for name in BOX_SCORE.names
    ]
    return lines.withColumn("cells", evaluate_once(F.struct(*cells))).select(
        *_FILE,
        (F.col("position") + 1).alias("line_no"),
        "header",
        "line",
        "cells",
        _rejection_reason().alias("reason"),
    )


def get_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid data lines of parsed files, cast to the clean log column types."""
    typed_columns = [
        F.col("cells")[f.name].try_cast(f.dataType).alias(f.name) for f in BOX_SCORE
    ]
    return (
        parsed.filter(F.col("reason").isNull() & (F.col("line_no") > 1))
        .select("file_id", "line_no", *typed_columns, "season", "season_type")
        .withColumn("game_date", parse_utc_date(F.col("game_date")))
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their reasons, including the headers of rejected files."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "file_id", "line_no", "reason", "line"
    )


def summarize_files(parsed: DataFrame) -> DataFrame:
    """Report each file's schema differences and its accepted and rejected line counts."""
    is_data = F.col("line_no") > 1
    return parsed.groupBy(
        "file_id", "header.status", "header.missing_columns", "header.extra_columns"
    ).agg(
        F.count_if(is_data).alias("data_lines"),
        F.count_if(is_data & F.col("reason").isNull()).alias("accepted_lines"),
        F.count_if(is_data & F.col("reason").isNotNull()).alias("rejected_lines"),
    )


def _split_into_chunks(log_files: DataFrame) -> DataFrame:
    """Split files into chunks of lines and repartition evenly so large files do not cause skew."""
    offsets = F.sequence(F.lit(0), F.size("all_lines") - 1, F.lit(LINES_PER_CHUNK))

    def build_chunk(offset: Column) -> Column:
        lines = F.slice("all_lines", offset + 1, LINES_PER_CHUNK)
        return F.struct(offset.alias("offset"), lines.alias("lines"))

    parallelism = log_files.sparkSession.sparkContext.defaultParallelism
    return (
        log_files.withColumn("all_lines", evaluate_once(F.split("csv_text", r"\r?\n")))
        .select(
            *_FILE,
            (F.col("csv_text") == "").alias("is_empty"),
            F.col("all_lines")[0].alias("first_line"),
            F.transform(offsets, build_chunk).alias("chunks"),
        )
        .select(*_FILE, "is_empty", "first_line", F.inline_outer("chunks"))
        .repartition(max(parallelism, log_files.rdd.getNumPartitions()))
    )


def _describe_header(header_names: Column, is_empty: Column) -> Column:
    expected_names = F.lit(BOX_SCORE.names)
    status = (
        F.when(is_empty, "empty")
        .when(
            F.size(F.array_distinct(header_names)) < F.size(header_names),
            "repeated_name",
        )
        .when(F.size(F.array_except(F.lit(LOG_KEY), header_names)) > 0, "missing_key")
        .otherwise("ok")
    )
    indices = [
        (F.array_position(header_names, name) - 1).cast("int").alias(name)
        for name in BOX_SCORE.names
    ]
    return F.struct(
        status.alias("status"),
        F.array_join(
            F.sort_array(F.array_except(expected_names, header_names)), ","
        ).alias("missing_columns"),
        F.array_join(
            F.sort_array(F.array_except(header_names, expected_names)), ","
        ).alias("extra_columns"),
        F.size(header_names).alias("width"),
        F.struct(*indices).alias("places"),
    )


def _rejection_reason() -> Column:
    cells = F.col("cells")
    numeric_fields = [
        field for field in BOX_SCORE if isinstance(field.dataType, NumericType)
    ]
    return (
        F.when(F.col("header.status") != "ok", F.col("header.status"))
        .when(F.col("position") == 0, None)
        .when(has_open_quote(F.col("line")), "open_quote")
        .when(F.size("fields") != F.col("header.width"), "field_count")
        .when(reduce(or_, [cells[key].isNull() for key in LOG_KEY]), "empty_key")
        .when(
            reduce(or_, [_is_bad_number(cells[f.name], f) for f in numeric_fields]),
            "bad_number",
        )
    )


def _is_bad_number(cell: Column, field: StructField) -> Column:
    value = cell.try_cast(field.dataType)
    if isinstance(field.dataType, IntegralType):
        is_valid = cell.rlike(r"\A-?\d++\z") & value.isNotNull()
    else:
        is_valid = cell.rlike(r"\A-?\d++(?:\.\d++)?\z") & (F.abs(value) < float("inf"))
    return cell.isNotNull() & ~is_valid
