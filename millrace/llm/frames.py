"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.workspace import new_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared folder and read it back.

    Later steps then read files instead of recomputing, also after an executor
    is lost, and see the same rows each time.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_row(docs: DataFrame) -> Column:
    """A key for each row of a table in Parquet files: its file and its place there.

    It is the same at each reading.  ``monotonically_increasing_id`` is not: it follows
    how files are split among tasks, and that changes when executors come or go.
    """
    source = docs.metadataColumn("_metadata")
    return F.struct(F.xxhash64(source["file_path"]).alias("file"), source["row_index"].alias("place"))


def map_texts(
    docs: DataFrame,
    text_col: str,
    keep: dict[str, str | Column],
    schema: str,
    rows_of: Callable[[list[str | None]], Iterable[Iterable]],
    rows_per_call: int = 256,
) -> DataFrame:
    """Apply a Python function to whole texts, a few hundred at a time.

    ``keep`` maps output names to input columns, by name or as expressions, that
    pass through unchanged;
    ``schema`` declares the columns that ``rows_of`` returns, as one sequence
    per column with one value for each text.  To keep the texts themselves, name them
    ``text`` in ``keep``; they are then sent to Python only once.
    """
    sent = {"text": F.col(f"`{text_col}`").cast("string")} if "text" not in keep else {}
    sent = {name: F.col(f"`{c}`") if isinstance(c, str) else c for name, c in keep.items()} | sent
    picked = docs.select(*[c.alias(name) for name, c in sent.items()])
    out = picked.select(*keep).schema
    made = docs.sparkSession.createDataFrame([], schema).schema
    for field in made:
        out = out.add(field)
    names, types, text_place = list(keep), arrow_types(made), list(sent).index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows_per_call):
                part = batch.slice(at, rows_per_call)
                columns = rows_of(part.column(text_place).to_pylist())
                arrays = [pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[: len(names)], *arrays], [*names, *types]
                )

    return picked.mapInArrow(run, out)


def arrow_types(schema) -> dict[str, pa.DataType]:
    """Arrow types of the plain column types that the operators return."""
    plain = {
        "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "float": pa.float32(),
        "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_(),
        "array<bigint>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string()),
    }
    return {f.name: plain[f.dataType.simpleString()] for f in schema}
