"""Import CSV exports, resolving columns by header name.

Spark's CSV reader assumes the same column order in all files and misses some malformed lines.
The files are therefore read as text, which keeps large files splittable across tasks, and each
line is validated against its own file's header before it is parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    first,
    isnull,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from matchmart.functions.csv_text import field_count, split_fields
from matchmart.schema import CSV_HEADERS, LONG, TEXT, optional_field, required_field
from matchmart.scratch import materialize_with_metrics, observe_metrics
from matchmart.session import default_settings
from matchmart.sources.tables import RAW_TABLE, read_table, replace_table, table_path

MALFORMED_TABLE = "malformed_lines"
# Broadcast limit for split metadata (about 300 bytes per split); 64 TB of input by default.
MAX_BROADCAST_SPLITS = 2**19
_SPLIT_KEY = ["source_file", "split_start"]

LINE_SCHEMA = StructType([required_field("value", TEXT)])
_LINEAGE_FIELDS = (required_field("source_file", TEXT), required_field("line_no", LONG))
# All CSV fields are ingested as strings. Type casting happens during the load.
RECORD_SCHEMA = StructType(
    [
        required_field("row_no", LONG),
        *_LINEAGE_FIELDS,
        *(optional_field(name, TEXT) for name in CSV_HEADERS.values()),
    ]
)
MALFORMED_SCHEMA = StructType(
    [*_LINEAGE_FIELDS, required_field("reason", TEXT), required_field("line", TEXT)]
)


def read_lines(reader: DataFrameReader | DataStreamReader, directory: str) -> DataFrame:
    """Recursively read a directory as text lines, with their source file and input split offset.

    Lines end in LF or CRLF. Any other carriage return is preserved as field data.
    """
    lines = reader.schema(LINE_SCHEMA).text(
        directory, lineSep="\n", recursiveFileLookup=True
    )
    text = col("value")
    return lines.select(
        col("_metadata.file_path").alias("source_file"),
        col("_metadata.file_block_start").alias("split_start"),
        when(text.endswith("\r"), left(text, length(text) - 1))
        .otherwise(text)
        .alias("line"),
    )


def _compute_split_layouts(lines: DataFrame) -> DataFrame:
    """Return one row per input split with its file's header layout and line and row offsets."""
    first_line = min_by("opening_line", "place").alias("first_line")
    splits = (
        lines.withColumn("opening_line", when(col("split_start") == 0, col("line")))
        .groupBy(*_SPLIT_KEY)
        .agg(F.min("place").alias("first_place"), count("*").alias("size"), first_line)
    )
    # These windows are cheap because they process one row per input split, not per line.
    file_window = Window.partitionBy("source_file").orderBy("split_start")
    global_window = Window.orderBy("source_file", "split_start")
    positions = transform(
        lit(list(CSV_HEADERS)),
        lambda name: (array_position("header", name) - 1).cast("int"),
    )
    return (
        splits.withColumn("first_line", first("first_line").over(file_window))
        .withColumn("lines_before", F.sum("size").over(file_window) - col("size"))
        .withColumn("header", split_fields("first_line"))
        .withColumns(
            {"positions": positions, "header_width": field_count("first_line")}
        )
        .drop("first_line", "header")
        .withColumn("rows_before", F.sum("size").over(global_window) - col("size"))
    )


def _number_lines(lines: DataFrame, after_row_no: int) -> DataFrame:
    """Add line numbers, row numbers and header layouts, then drop headers and empty lines."""
    lines = lines.withColumn("place", monotonically_increasing_id())
    layouts, metrics = materialize_with_metrics(
        _compute_split_layouts(lines), splits=count("*")
    )
    if metrics["splits"] <= MAX_BROADCAST_SPLITS:
        layouts = broadcast(layouts)
    split_line_no = col("place") - col("first_place") + 1
    validated_line_no = when(
        split_line_no.between(1, col("size")), split_line_no
    ).otherwise(
        raise_error("The files were changed or split anew during their import.")
    )
    return (
        lines.join(layouts, _SPLIT_KEY, "left")
        .withColumn("line_no", coalesce("lines_before", lit(0)) + validated_line_no)
        .withColumn("row_no", col("rows_before") + split_line_no + after_row_no)
        .filter((col("line_no") > 1) & (col("line") != ""))
    )


def import_lines(
    lines: DataFrame, records_path: str, malformed_path: str, after_row_no: int = 0
) -> None:
    """Parse the output of :func:`read_lines`, writing records and malformed lines separately.

    ``row_no`` is ordered by file path, then line number. Empty lines are skipped. Empty fields
    and columns missing from the header become null; unknown columns are ignored.

    The first scan only extracts headers and counts lines. The second parses and writes the
    records, and a third runs only if malformed lines were found. No line is written twice.
    """
    spark = lines.sparkSession
    is_valid = coalesce(col("width") == col("header_width"), lit(False))
    exprs = [
        f"nullif(get(fields, positions[{index}]), '') AS {name}"
        for index, name in enumerate(CSV_HEADERS.values())
    ]
    reason = when(isnull("width"), "bad_quoting").otherwise("wrong_field_count")
    # Split boundaries depend on the core count, so pin them in case executors are added or removed.
    split_conf = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    with default_settings(spark, split_conf):
        data_lines = _number_lines(lines, after_row_no).withColumn(
            "width", field_count("line")
        )
        observed, observation = observe_metrics(
            data_lines, malformed=count_if(~is_valid)
        )
        records = observed.filter(is_valid).withColumn("fields", split_fields("line"))
        replace_table(
            records.selectExpr("row_no", "source_file", "line_no", *exprs), records_path
        )
        malformed = data_lines.filter(~is_valid & lit(observation.get["malformed"] > 0))
        malformed = malformed.withColumn("reason", reason).select(
            *MALFORMED_SCHEMA.names
        )
        replace_table(malformed, malformed_path)


def import_csv_folder(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Import a directory of CSV exports into the raw table and quarantine malformed lines."""
    records_path, malformed_path = (
        table_path(output_dir, name) for name in (RAW_TABLE, MALFORMED_TABLE)
    )
    import_lines(read_lines(spark.read, input_dir), records_path, malformed_path)
    return read_table(spark, records_path, RECORD_SCHEMA)
