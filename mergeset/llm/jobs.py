"""How the operators of this package run: Arrow tasks, checkpoints, table reads."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mergeset.llm.text import Texts, runs

#: Turns a run of rows into the values of new columns, in the order of the schema.
RunFunction = Callable[[pa.RecordBatch, Texts], Sequence]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def map_batches(frame: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]], schema: str) -> DataFrame:
    """Run ``function`` once per task over its Arrow batches; it yields lists of columns."""
    names = [field.split()[0] for field in schema.split(", ")]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], names)

    return frame.mapInArrow(task, schema)


def free_name(name: str, taken: Sequence[str]) -> str:
    """``name``, with underscores in front while ``taken`` has it in any case."""
    while name.lower() in {column.lower() for column in taken}:
        name = "_" + name
    return name


def columns(names: Sequence[str]) -> list[F.Column]:
    """The columns of these names, which may have dots and backticks in them."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in names]


def annotate(frame: DataFrame, function: RunFunction, fields: str, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, and a last column, a struct of what ``function`` says of its text.

    ``fields`` is the struct's schema. The last column is called ``found``,
    or gets underscores in front while ``keep`` has that name in any case. A task holds one run
    of rows at a time.
    """
    name = free_name("found", [*keep, text])
    names = [field.split()[0] for field in fields.split(", ")]
    sent = [*keep, *({text} - set(keep))]
    kept = StructType([frame.schema[column] for column in keep])
    schema = StructType([*kept.fields, *StructType.fromDDL(f"`{name}` struct<{', '.join(f'{x.split()[0]}: {x.split()[1]}' for x in fields.split(', '))}>").fields])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in runs(batches, text):
            values = [x if isinstance(x, pa.Array) else pa.array(x) for x in function(rows, texts)]
            yield pa.RecordBatch.from_arrays([*(rows.column(place) for place in range(len(keep))), pa.StructArray.from_arrays(values, names)], [*keep, name])

    # Spark can't send columns with such names to a task
    plain = [free_name(f"column_{place}", sent) if set(column) & {".", "`"} else column for place, column in enumerate(sent)]
    return frame.select(*(column.alias(inside) for column, inside in zip(columns(sent), plain))).mapInArrow(task, schema)


def found(frame: DataFrame) -> F.Column:
    """The struct that :func:`annotate` added."""
    return F.col(f"`{frame.columns[-1]}`")


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A cluster names a folder that all executors share in ``spark.checkpoint.dir``. Only a
    local session without that setting gets a temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def checkpointed(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the session's checkpoint folder and read it from there.

    The result has no lineage, so a lost executor costs no recomputation.
    """
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def written(frame: DataFrame) -> DataFrame:
    """As :func:`checkpointed`, but as a Parquet table.

    A checkpoint hands what Spark knows of its columns on to the next plan. In a loop that
    grows with every round until planning takes minutes; a table starts afresh. It has
    two files a core at most, as small tables are mostly the cost of their files.
    """
    path = f"{shared_folder(frame.sparkSession)}/{uuid.uuid4().hex}"
    frame.coalesce(2 * frame.sparkSession.sparkContext.defaultParallelism).write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def broadcast_if_small(frame: DataFrame, most: int = 2_000_000) -> DataFrame:
    """Mark a narrow ``frame`` for a broadcast join if it has at most ``most`` rows.

    Larger frames are left to Spark, which then shuffles both sides. The
    frame is counted, so it should be cheap to read.
    """
    return F.broadcast(frame) if frame.count() <= most else frame
