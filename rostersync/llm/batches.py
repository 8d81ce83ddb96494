"""Running Python over a DataFrame's rows as Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Rows = Callable[[pa.RecordBatch], dict]


def map_batches(df: DataFrame, schema: str, prepare: Callable[[], Rows], at_once: int = 16_000_000) -> DataFrame:
    """``df`` with each Arrow batch replaced by the columns that a function makes of it.

    ``prepare`` runs once per task and returns that function, so models and
    compiled templates are set up once.  Batches of over ``at_once`` bytes are
    handed over in several parts, which bounds the memory of a task.  Columns passed on as Arrow arrays keep
    their values exactly, null integers included.
    """
    kind = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, arrow = prepare(), to_arrow_schema(kind)
        for batch in batches:
            size = -(-batch.num_rows // (batch.nbytes // at_once + 1)) or 1
            for at in range(0, batch.num_rows, size):
                made = rows(batch.slice(at, size))
                yield pa.RecordBatch.from_arrays(
                    [v if isinstance(v := made[f.name], pa.Array) else pa.array(v, type=f.type) for f in arrow], schema=arrow)
    return df.mapInArrow(run, kind)
