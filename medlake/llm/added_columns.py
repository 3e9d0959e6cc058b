"""Add computed columns to a table whatever its own columns are called."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from medlake.llm.text_batches import blocks_of_rows


def unused_name(columns: list[str], name: str) -> str:
    """``name``, lengthened until no column has it."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_text_columns(docs: DataFrame, text_col: str, added: str, make: Callable[[str], tuple]) -> DataFrame:
    """Add the columns that ``make`` derives from each text (null texts are empty).

    ``added`` declares them as a schema text; they replace columns of the same names.
    Texts are handled a block at a time, so a task holds few of them at once.
    """
    fields = StructType.fromDDL(added)
    kept = docs.select(*(c for c in docs.columns if c not in fields.names))
    schema = StructType(kept.schema.fields + fields.fields)
    made, names, text_at = to_arrow_schema(fields), schema.names, kept.columns.index(text_col)

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in blocks_of_rows(batches, text_at=text_at):
            new = [pa.array(values, field.type) for values, field in zip(zip(*map(make, texts)), made)]
            yield pa.RecordBatch.from_arrays([*block.columns, *new], names=names)

    return kept.mapInArrow(task, schema)
