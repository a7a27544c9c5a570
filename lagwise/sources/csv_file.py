"""Read CSV files of any size with a common header as series, preserving record order."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
)

from lagwise.functions.columns import alias_columns, verbatim
from lagwise.functions.text import parse_number, trim_and_nullify_missing
from lagwise.operators.series import SeriesFrame
from lagwise.sources.csv_text import count_fields
from lagwise.sources.storage import materialize, require_path

_RECORD_POSITION_COLUMNS = ("file_path", "file_offset", "record_no")


def read_csv_series(
    spark: SparkSession,
    path: str,
    expected_columns: int | None = None,
    index_column: int | None = None,
    multi_line: bool = False,
    key_column: str | None = None,
) -> SeriesFrame:
    """Read the numeric columns of the CSV files under ``path`` as one series per ``file_path``.

    ``index_column`` is the zero-based position of the row label column, which is dropped. Other text
    columns are kept in the rows. If ``key_column`` is set, each file yields one series per distinct value,
    exposed as ``series_key``. Large files are read in parallel unless ``multi_line`` is enabled to allow
    line breaks in quoted fields. Short records are padded. Mismatched headers and records with more fields
    than the header raise ``ValueError``.
    """
    reader = spark.read.options(
        escape='"', multiLine=multi_line, columnNameOfCorruptRecord="_uneven"
    )
    header = reader.csv(require_path(spark, str(path)), header=True).columns
    data_columns = [
        name
        for position, name in enumerate(header)
        if position != index_column and name != key_column
    ]
    if expected_columns is not None and len(data_columns) != expected_columns:
        raise ValueError(
            f"{path} should have {expected_columns} data columns but has {len(data_columns)}: {data_columns}"
        )
    if conflicting_names := sorted(
        {"series_key", *_RECORD_POSITION_COLUMNS} & set(data_columns)
    ):
        raise ValueError(
            f"{path} has columns named {conflicting_names}, which are reserved for each row's place"
        )
    if key_column and key_column not in header:
        raise ValueError(f"{path} has no column named {key_column}")

    field_by_name = {
        name: col("_fields")[position] for position, name in enumerate(header)
    }
    key_exprs = (
        {"series_key": coalesce(field_by_name[key_column], lit(""))}
        if key_column
        else {}
    )
    value_exprs = [
        trim_and_nullify_missing(field_by_name[name]).alias(name)
        for name in data_columns
    ]
    strings_df = _read_validated_records(reader, str(path), len(header)).select(
        *_RECORD_POSITION_COLUMNS, *alias_columns(**key_exprs), *value_exprs
    )

    numeric_flags_df = strings_df.select(
        *(
            count(verbatim(name)) == count(parse_number(verbatim(name)))
            for name in data_columns
        )
    )
    numeric_columns = [
        name
        for name, is_numeric in zip(data_columns, numeric_flags_df.first() or ())
        if is_numeric
    ]
    typed_exprs = [
        (
            parse_number(verbatim(name)).alias(name)
            if name in numeric_columns
            else verbatim(name)
        )
        for name in strings_df.columns
    ]
    return SeriesFrame.of(
        strings_df.select(*typed_exprs),
        _RECORD_POSITION_COLUMNS[1:],
        ["file_path", *key_exprs],
        numeric_columns,
    )


def _read_validated_records(
    reader: DataFrameReader, path: str, n_fields: int
) -> DataFrame:
    """Read each data record into a ``_fields`` array, validating headers and field counts.

    Headers are read as records because Spark would otherwise apply one header to all files.
    """
    field_names = [f"_{position}" for position in range(n_fields)]
    raw_df = reader.schema(
        ", ".join(f"{name} string" for name in (*field_names, "_uneven"))
    ).csv(path, header=False)
    position_exprs = (
        col("_metadata.file_path"),
        col("_metadata.file_block_start"),
        monotonically_increasing_id(),
    )
    record_exprs = alias_columns(
        _fields=array(*field_names), _too_long=count_fields(col("_uneven")) > n_fields
    )
    # Generated IDs depend on how file splits are packed into tasks, so materialize them before use.
    records_df = materialize(
        raw_df.select(
            *alias_columns(**dict(zip(_RECORD_POSITION_COLUMNS, position_exprs))),
            *record_exprs,
        )
    )

    first_record = F.min(struct(*_RECORD_POSITION_COLUMNS[1:], "_fields")).alias(
        "_first"
    )
    files_df = materialize(
        records_df.groupBy("file_path").agg(
            first_record, F.max("_too_long").alias("_too_long")
        )
    )
    if invalid_file := files_df.filter("_too_long").first():
        raise ValueError(
            f"{invalid_file.file_path} has a record longer than the header of {n_fields} fields"
        )
    if (
        len(
            distinct_headers := files_df.groupBy("_first._fields")
            .agg(F.min("file_path"))
            .take(2)
        )
        > 1
    ):
        raise ValueError(
            "The headers differ: "
            + " and ".join(f"{file} has {header}" for header, file in distinct_headers)
        )
    return records_df.join(
        files_df.select("file_path", "_first.*"),
        list(_RECORD_POSITION_COLUMNS),
        "left_anti",
    )
