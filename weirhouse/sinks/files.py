"""Lake table writers: full overwrite, append and partition overwrite."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter

from weirhouse.session import run_concurrently
from weirhouse.sources.files import PARQUET, FileFormat, read_lake_table
from weirhouse.storage import (
    list_partition_values,
    list_names,
    get_fs_and_path,
    create_scratch_folder,
    touch,
)


@dataclass(frozen=True)
class Layout:
    """A table's storage layout: partition columns (`folders`), in-file sort order and file format.

    Rebalancing compacts a small partition into one file and splits a large partition across many
    tasks, whereas a plain repartition would send it all to one task. Disable it to avoid the
    shuffle when each task's rows already belong to only a few partitions.
    """

    folders: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    file_format: FileFormat = PARQUET
    rebalance: bool = True
    rows_per_file: int | None = 5_000_000

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for this layout, leaving the table to declare its partition columns."""
        if self.folders and self.rebalance:
            df = df.hint("rebalance", *self.folders)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.folders, *self.sort_by)
        writer = df.write.format(self.file_format.name).options(
            **self.file_format.write_options
        )
        return writer.option("maxRecordsPerFile", self.rows_per_file or 0)

    def save(self, df: DataFrame, path: str, mode: str, **options: str) -> None:
        """Write rows to a path in this layout."""
        self.writer(df).save(path, mode=mode, partitionBy=list(self.folders), **options)


FLAT_LAYOUT = Layout()


def overwrite(df: DataFrame, path: str, layout: Layout = FLAT_LAYOUT) -> None:
    """Overwrite an entire table."""
    layout.save(df, path, "overwrite", partitionOverwriteMode="static")


def overwrite_joined(df: DataFrame, path: str, layout: Layout) -> None:
    """Overwrite an entire CSV table, producing one file per partition.

    Tasks write headerless part files in parallel, so only the concatenation within each partition
    is serial. The `_SUCCESS` marker is written once every partition's files have been merged.
    """
    spark = df.sparkSession
    file_format = layout.file_format
    header_path = f"{create_scratch_folder(spark, 'header')}/rows"
    overwrite(
        df.drop(*layout.folders).limit(0), header_path, Layout(file_format=file_format)
    )
    options = {
        "header": False,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    }
    headerless_format = replace(
        file_format, write_options={**file_format.write_options, **options}
    )
    overwrite(df, path, replace(layout, file_format=headerless_format))
    partition_dirs = [path]
    for partition_column in layout.folders:
        partition_dirs = [
            f"{directory}/{partition_column}={value}"
            for directory in partition_dirs
            for value in list_partition_values(spark, directory, partition_column)
        ]

    def list_part_files(directory: str) -> list:
        names = (
            name for name in list_names(spark, directory) if name.startswith("part-")
        )
        return [get_fs_and_path(spark, f"{directory}/{name}") for name in names]

    def merge_part_files(directory: str) -> None:
        data_files = list_part_files(directory)
        filesystem, output_path = get_fs_and_path(spark, f"{directory}/part-00000.csv")
        with closing(filesystem.create(output_path, False)) as output_stream:
            for part_fs, part_path in header_files + data_files:
                with closing(part_fs.open(part_path)) as input_stream:
                    input_stream.transferTo(output_stream)
        for part_fs, part_path in data_files:
            part_fs.delete(part_path, False)

    header_files = list_part_files(header_path)
    run_concurrently(spark, merge_part_files, partition_dirs)
    touch(spark, f"{path}/_SUCCESS")


def overwrite_table(
    df: DataFrame, path: str, layout: Layout = FLAT_LAYOUT
) -> DataFrame:
    """Overwrite an entire table and return a DataFrame that reads it back."""
    overwrite(df, path, layout)
    return read_lake_table(df.sparkSession, path, df.schema, layout.file_format)


def append(df: DataFrame, path: str, layout: Layout = FLAT_LAYOUT) -> None:
    """Append rows to a table."""
    layout.save(df, path, "append")


def overwrite_partitions(df: DataFrame, path: str, layout: Layout) -> None:
    """Overwrite the partitions present in `df`, leaving all others unchanged.

    The old files stay in place until every task has finished, so `df` may read them.
    """
    layout.save(df, path, "overwrite", partitionOverwriteMode="dynamic")


def truncate_partitions(
    template_df: DataFrame, path: str, layout: Layout, days: Iterable[date]
) -> None:
    """Empty the given date partitions, which `overwrite_partitions` cannot do."""
    (partition_column,) = layout.folders
    empty_df = template_df.drop(partition_column).limit(0)
    for day in days:
        overwrite(
            empty_df,
            f"{path}/{partition_column}={day}",
            Layout(file_format=layout.file_format),
        )
