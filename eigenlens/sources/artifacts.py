"""Readers for the run artifact store: timing reports, saved projections, result directories and logs.

A store is a directory, or a listing table that holds each file's text. The parsers keep invalid lines and
tag them with a ``reason``, so a single pass yields both the valid and the quarantined rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenlens.functions.cells import (
    SEPARATOR,
    cell_named,
    split_cells,
    split_lines,
    to_number,
    to_whole_number,
)
from eigenlens.functions.paths import (
    LABEL_SEGMENT,
    strip_bucket_prefix,
    file_name,
    folder_at_segment,
    url_to_path,
)
from eigenlens.functions.stamps import STAMP_PATTERN, parse_stamp
from eigenlens.functions.vectors import all_finite, finite_or_null
from eigenlens.operators.skew import lookup_join
from eigenlens.sources.folders import list_files, read_folder
from eigenlens.sources.tables import is_table, read_parquet, stream_parquet
from eigenlens.storage import materialize


def layout_headers(components: int) -> dict[str, str]:
    """Return the CSV header for each saved projection layout."""
    score_header = ";".join(f"F{axis + 1}" for axis in range(components))
    return {
        "wide": f";{score_header};Path",
        "vector": ";pcaFeatures;Path",
        "tsne": ";tsne1;tsne2;label",
    }


def read_store(
    spark: SparkSession, root: str, prefix: str = "", streaming: bool = False
) -> DataFrame:
    """Recursively read files named ``<prefix>*`` as path, relative_path, modification_time and body."""
    if is_table(root):
        files_df = (stream_parquet if streaming else read_parquet)(
            spark, root, "run_artifacts"
        )
        files_df = files_df.withColumn(
            "relative_path", strip_bucket_prefix(F.col("path"))
        )
    else:
        files_df = (
            read_folder(spark, root, f"{prefix}*", streaming)
            if streaming
            else list_files(spark, root)
        )
        files_df = files_df.withColumn("body", F.col("content").cast("string"))
    matched_df = files_df.filter(file_name(F.col("path")).startswith(prefix))
    return matched_df.select("path", "relative_path", "modification_time", "body")


def _explode_data_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per non-empty line after the header. A file with no data yields one row with a null line."""
    lines = F.col("lines")
    return (
        files_df.select(
            "path", "modification_time", split_lines(F.col("body")).alias("lines")
        )
        .withColumn("header", lines[0])
        .select(
            F.col("path").alias("file_path"),
            "modification_time",
            "header",
            F.explode_outer(
                F.array_remove(F.slice(lines, 2, F.array_size(lines)), "")
            ).alias("line"),
        )
    )


def read_report_lines(
    spark: SparkSession, root: str, streaming: bool = False
) -> DataFrame:
    """Parse the ``report_*.csv`` files directly under ``root`` into one row per non-empty data line.

    Cells are looked up by header name; nb_images, nb_slaves and elapsed are null if missing or
    malformed, and ``reason`` identifies the first invalid one. ``run_ts`` is parsed from the file name.
    """
    relative_path = F.col("relative_path")
    files_df = read_store(spark, root, "report_", streaming).filter(
        relative_path.endswith(".csv") & ~relative_path.contains("/")
    )
    cells, header = F.col("cells"), F.col("header")
    timestamp_str = F.regexp_extract(
        "file_path", rf"/report_[0-9]+_[0-9]+_({STAMP_PATTERN})\.csv\z", 1
    )
    parsed_columns = {
        "nb_images": to_whole_number(cell_named(cells, header, "nb_images")),
        "nb_slaves": to_whole_number(cell_named(cells, header, "nb_slaves")),
        "elapsed": finite_or_null(to_number(cell_named(cells, header, "elapsed"))),
    }
    reason = F.coalesce(
        *(F.when(F.isnull(column), f"bad_{column}") for column in parsed_columns)
    )
    return (
        _explode_data_lines(files_df)
        .filter(F.col("line") != "")
        .withColumns(
            {
                "cells": split_cells(F.col("line")),
                "header": split_cells(header),
                "stamp": timestamp_str,
            }
        )
        .withColumns({**parsed_columns, "run_ts": parse_stamp(F.col("stamp"))})
        .select(
            "file_path",
            "modification_time",
            "line",
            *parsed_columns,
            "run_ts",
            reason.alias("reason"),
        )
    )


def _read_csv_lines(
    spark: SparkSession, root: str, name_pattern: str, known_headers: Sequence[str]
) -> DataFrame:
    """Read CSV files matching ``name_pattern`` as file_path, header and line; line is null for the header row.

    Files are read line by line, so large ones can be split across tasks. Part files in a directory
    with a matching name are treated as one file. If a file's header is in ``known_headers``, later
    occurrences of it are kept as data lines.
    """
    text_df = spark.read.text(root, recursiveFileLookup=True, pathGlobFilter="*.csv")
    lines_df = text_df.select(
        F.col("_metadata.file_path").alias("url"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    ).filter(F.col("url").rlike(rf"/({name_pattern})(/part-[^/]*)?\z"))
    header_counts = F.array(
        *(F.count_if(F.col("line") == header) for header in known_headers)
    )
    headers_df = materialize(
        lines_df.withColumn(
            "position",
            F.when(F.col("block_start") == 0, F.monotonically_increasing_id()),
        )
        .groupBy("url")
        .agg(
            F.min_by("line", "position").alias("header"),
            F.map_from_arrays(F.lit(known_headers), header_counts).alias("n"),
        )
        .withColumn(
            "file_path",
            F.regexp_replace(url_to_path(F.col("url")), r"(?<=\.csv)/part-[^/]*\z", ""),
        )
    )
    repeated_headers = F.explode(
        F.array_repeat("header", (F.col("n")[F.col("header")] - 1).cast("int"))
    )
    joined_df = lookup_join(lines_df, headers_df.drop("n"), ["url"], "block_start")
    data_lines_df = joined_df.select(
        "file_path", "header", F.nullif("line", "header").alias("line")
    )
    return data_lines_df.union(
        headers_df.select("file_path", "header", repeated_headers)
    )


def read_projection_lines(
    spark: SparkSession,
    root: str,
    components: int = 2,
    label_segment: int = LABEL_SEGMENT,
    layouts: Sequence[str] = ("wide", "vector", "tsne"),
) -> DataFrame:
    """Parse ``pca_*.csv`` files, plus ``result.csv`` if ``layouts`` includes "tsne", into one row per line.

    The layout is detected from the header: "wide" has one column per component, "vector" has a single
    ``[x,y]`` cell, and "tsne" has a label instead of the path. Returns file_path, layout, row_no, scores,
    path and label; invalid lines and files with an unknown layout also get a reason and the raw line.
    """
    name_pattern = (
        r"pca_[^/]*\.csv|result\.csv" if "tsne" in layouts else r"pca_[^/]*\.csv"
    )
    headers = layout_headers(components)
    if is_table(root):
        lines_df = _explode_data_lines(
            read_store(spark, root).filter(F.col("path").rlike(rf"/({name_pattern})\z"))
        )
    else:
        lines_df = _read_csv_lines(spark, root, name_pattern, list(headers.values()))
    header = F.col("header")
    layout = F.col("layout")
    cells = F.col("cells")
    detected_layout = F.coalesce(
        *(F.when(header == headers[name], name) for name in layouts)
    )

    def parse_numbers(strings: Column, start: int, count: int) -> Column:
        return F.array(
            *(to_number(F.get(strings, start + offset)) for offset in range(count))
        )

    scores = (
        F.when(layout == "wide", parse_numbers(cells, 1, components))
        .when(layout == "vector", parse_numbers(F.col("pair"), 0, 2))
        .when(layout == "tsne", parse_numbers(cells, 1, 2))
    )
    pair = F.when(
        layout == "vector",
        F.split(F.regexp_extract(F.get(cells, 1), r"\A\[([^,]*,[^,]*)\]\z", 1), ","),
    )
    expected_cell_count = F.coalesce(
        *(
            F.when(layout == name, headers[name].count(SEPARATOR) + 1)
            for name in layouts
        )
    )
    last_cell = F.nullif(F.try_element_at(cells, F.lit(-1)), F.lit(""))
    parsed_columns = {
        "row_no": to_whole_number(F.get(cells, 0), "bigint"),
        "scores": scores,
        "path": F.when(layout != "tsne", last_cell),
        "label": F.when(layout == "tsne", last_cell).otherwise(
            folder_at_segment(last_cell, label_segment)
        ),
    }
    reason = (
        F.when(layout.isNull(), "unknown_layout")
        .when(F.array_size(cells) != expected_cell_count, "cell_count")
        .when(F.isnull("row_no"), "bad_index")
        .when(~F.coalesce(all_finite(F.col("scores")), F.lit(False)), "bad_score")
    )
    return (
        lines_df.withColumn("layout", detected_layout)
        .filter((F.col("line") != "") | layout.isNull())
        .withColumn("cells", split_cells(F.col("line")))
        .withColumn("pair", pair)
        .withColumns(parsed_columns)
        .withColumn("reason", reason)
        .withColumn("line", F.when(F.isnotnull("reason"), F.nullif("line", F.lit(""))))
        .select("file_path", "layout", *parsed_columns, "reason", "line")
    )
