"""Result files for the people who sent in a list."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yescast.runtime import require_shared
from yescast.sources.files import SharedPath

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(rows: DataFrame, folder: str, groups: Sequence[str] = ()) -> None:
    """Write CSV files with a header into a new folder, with a subfolder ``name=value`` per group."""
    require_shared(
        rows.sparkSession, SharedPath(rows.sparkSession, folder).parent().uri
    )
    rows.write.options(header=True, **_CSV_OPTIONS).partitionBy(*groups).csv(folder)


def write_ranked_csv(
    ordered: DataFrame,
    folder: str,
    groups: Sequence[str],
    columns: Sequence[str],
    expected: DataFrame | None = None,
) -> None:
    """``write_csv`` for rows that ``ordering.sort_rows`` arranged, in their order and without a shuffle.

    A group that spans partitions has several files, which continue each other in name order. Each of the
    ``expected`` groups that has no rows gets a file with the header alone.
    """
    target = SharedPath(ordered.sparkSession, folder)
    if target.exists():
        raise FileExistsError(folder)
    present = ordered.select(*groups).distinct()
    absent = (
        None
        if expected is None
        else expected.select(*groups).distinct().subtract(present)
    )
    if groups and target.mounted():
        require_shared(ordered.sparkSession, target.parent().uri)
        record = F.concat(F.to_csv(F.struct(*columns), _CSV_OPTIONS), F.lit("\n"))
        lines = ordered.select(
            _file_name(groups, F.col("_slice")), record.alias("line")
        )
        if absent:
            lines = lines.union(absent.select(_file_name(groups, F.lit(0)), F.lit("")))
        _write_to_mount(lines, target.mounted(), ",".join(columns))
        (target / "_SUCCESS").create(b"")
    else:
        write_csv(
            ordered.sortWithinPartitions(*groups, "_place").select(*groups, *columns),
            folder,
            groups,
        )
        if absent:
            headers = absent.withColumns({name: F.lit(name) for name in columns})
            headers.write.mode("append").partitionBy(*groups).csv(folder)


def _file_name(groups: Sequence[str], part_no: Column) -> Column:
    folders = [
        F.concat_ws("=", F.lit(name), F.url_encode(F.col(name).cast("string")))
        for name in groups
    ]
    return F.concat_ws(
        "/", *folders, F.concat(F.lit("part-"), F.lpad(part_no, 8, "0"), F.lit(".csv"))
    ).alias("name")


def _write_to_mount(lines: DataFrame, root: str, header: str) -> None:
    """Let the tasks write the files themselves.

    On a mounted folder Hadoop may start three processes for every file, which for thousands of small lists
    takes ten times as long as scoring them. A file's name and content follow from the checkpointed rows and
    it appears by a rename, so a task that runs twice leaves the same result.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Scalar]]:
        """Each file's lines in a batch, joined into one text."""
        for batch in batches:
            files = pc.run_end_encode(batch["name"])
            by_file = pa.ListArray.from_arrays(
                [0, *files.run_ends.to_pylist()], batch["line"]
            )
            yield from zip(
                files.values.to_pylist(),
                pc.binary_join(by_file, pa.scalar("", batch["line"].type)),
            )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, own in groupby(pieces(batches), itemgetter(0)):
            path = Path(root, name)
            path.parent.mkdir(parents=True, exist_ok=True)
            draft = path.with_name(f"_draft_{uuid.uuid4().hex}")
            with draft.open("xb") as file:
                file.write(f"{header}\n".encode())
                file.writelines(text.as_buffer() for _, text in own)
            draft.replace(path)
        yield from ()

    lines.mapInArrow(write, "name string").collect()
