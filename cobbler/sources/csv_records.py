"""Records of CSV files, read by as many tasks as a file has blocks.

A quoted cell may hold line ends, so a task that starts within a file can't tell whether
its first line starts a record.  Spark's text reader deals a file out in blocks of whole
lines.  A first pass follows each block from both states it may begin in: between records,
or inside a quoted cell.  Chaining these along a file gives an index of one row a block:
the true state, the number of records before it, and the text that completes its last
record.  A second pass then puts the lines of each block together.

Lines end in a line feed, with or without a carriage return before it.  Blank lines hold
no record.  A quote opens a cell only at its start.  A cell still open at the end of its
file ends there; one that goes on through a whole further block is an error.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cobbler.workspace import checkpoint_root

# Up to this many blocks, the index is broadcast, so the lines aren't shuffled.
BROADCAST_BLOCKS = 100_000

QUOTED = r'(?:[^"]++|"")*+"[^,]*+'
CELLS_AFTER = rf'(?:,(?:"{QUOTED}|(?!")[^,]*+))*+'
FROM_BETWEEN = re.compile(rf'(?:"{QUOTED}|(?!")[^,]*+){CELLS_AFTER}')
FROM_INSIDE = re.compile(QUOTED + CELLS_AFTER)

# Columns that a file can have at most; a wider one is an error.
WIDEST = 64

# Doubled quotes, multi-line cells, no trimming.
CSV_READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

BLOCK = [("path", pa.string()), ("start", pa.int64()), ("written", pa.timestamp("us", "UTC"))]
SURVEYED = pa.schema([*BLOCK, ("ends_inside", pa.bool_()), ("records", pa.int64()), ("first", pa.string()),
                      ("inside_ends_inside", pa.bool_()), ("inside_records", pa.int64()), ("head", pa.string())])
INDEXED = pa.schema([*BLOCK, ("inside", pa.bool_()), ("before", pa.int64()), ("skipped", pa.int64()), ("rest", pa.string()),
                     ("header", pa.string()), ("fault", pa.string())])
JOINED = pa.schema([("block", pa.int64()), ("number", pa.int64()), ("record", pa.string()), ("unfinished", pa.bool_())])


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a quoted cell is open after the line, given whether one was before it."""
    if '"' not in line:
        return inside
    return (FROM_INSIDE if inside else FROM_BETWEEN).fullmatch(line) is None


class Joiner:
    """Puts consecutive lines of a block together as records."""

    def __init__(self, inside: bool):
        self.inside, self.in_head = inside, inside
        self.lines: list[str] = []
        self.records, self.head, self.first = 0, None, None

    def add(self, line: str) -> str | None:
        """The record that ends with this line, if one does that also began in this block."""
        self.lines.append(line)
        self.inside = ends_inside(line, self.inside)
        if self.inside:
            return None
        record, self.lines = "\n".join(self.lines).removesuffix("\r"), []
        if self.in_head:
            self.in_head, self.head = False, record
            return None
        if not record:
            return None
        self.records += 1
        if self.first is None:
            self.first = record
        return record

    def unfinished(self) -> str | None:
        """The start of a record that goes on in the next block."""
        return "\n".join(self.lines) if self.lines and not self.in_head else None


def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block, how many records begin in it and how it ends, from either state."""
    block, between, inside = None, None, None

    def found() -> pa.RecordBatch:
        ends = [(j.inside, j.records + (j.unfinished() is not None)) for j in (between, inside)]
        values = (*block, *ends[0], between.first, *ends[1], inside.head)
        return pa.RecordBatch.from_pylist([dict(zip(SURVEYED.names, values))], SURVEYED)

    for batch in batches:
        written = batch.column("written")
        for i, (path, start, line) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("path", "start", "line")))):
            if block is None or start != block[1] or path != block[0]:
                if block:
                    yield found()
                block, between, inside = (path, start, written[i].as_py()), Joiner(False), Joiner(True)
            line = line.decode(errors="replace")
            between.add(line)
            if start:
                inside.add(line)
    if block:
        yield found()


def chain(found: pa.Table) -> pa.Table:
    """The index of one file, which may be several parts in name order, from what was found in each block."""
    rows, before, path = [], 0, None
    for b in sorted(found.to_pylist(), key=lambda b: (b["path"], b["start"])):
        if b["path"] != path:
            path, inside, header, begun = b["path"], False, None, False
        fault = None
        if inside:
            rows[-1]["rest"] = b["head"]
            if b["head"] is None:
                fault = "a quoted cell goes on through a whole block"
        elif not begun:
            header = b["first"]
        if begun and header is None:
            fault = "the header goes on after the first block"
        records = b["inside_records" if inside else "records"]
        skipped = int(not begun and records > 0)
        rows.append({c: b[c] for c, _ in BLOCK} | {"inside": inside, "before": before - skipped, "skipped": skipped,
                                                  "rest": None, "header": header, "fault": fault})
        begun, before = begun or records > 0, before + records - skipped
        inside = b["inside_ends_inside" if inside else "ends_inside"]
    return pa.Table.from_pylist(rows, INDEXED)


def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All records that begin in each block, numbered from 1."""
    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(JOINED.types)], schema=JOINED)

    def last() -> list[tuple]:
        record = joiner.unfinished() if joiner else None
        return [] if record is None else [(block, joiner.records + 1, record, True)]

    block, joiner = None, None
    for batch in batches:
        rows = []
        for at, inside, line in zip(*(column.to_pylist() for column in batch.columns)):
            if at != block:
                rows += last()
                block, joiner = at, Joiner(inside)
            if (record := joiner.add(line.decode(errors="replace"))) is not None:
                rows.append((block, joiner.records, record, False))
        yield table(rows)
    yield table(last())


def cells(record: Column) -> Column:
    """The cells of one record's text, as an array with a place for one more than the widest file has."""
    names = [f"_c{i}" for i in range(WIDEST + 1)]
    parsed = F.from_csv(record, ", ".join(f"{c} string" for c in names), CSV_READ_OPTIONS)
    return F.transform(F.array(parsed), lambda row: F.array(*[row[c] for c in names]))[0]


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """`(path, start, written, line)` of all CSV files under the paths; `start` tells blocks of a file apart.

    Blocks depend on the number of cores, which may change between two passes.  A session of
    its own holds that number fixed for these reads and leaves the caller's settings alone.
    """
    fixed = spark.newSession()
    defaults = {"minPartitionNum": str(spark.sparkContext.defaultParallelism), "maxPartitionBytes": None, "openCostInBytes": None}
    for name, default in defaults.items():
        if value := spark.conf.get(f"spark.sql.files.{name}", default):
            fixed.conf.set(f"spark.sql.files.{name}", value)
    lines = (fixed.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.[cC][sS][vV]")
             .text(paths))
    return lines.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
                        F.col("_metadata.file_modification_time").alias("written"), F.col("value").cast("binary").alias("line"))


def read_records(spark: SparkSession, paths: str | list[str], file_of: Callable[[Column], Column],
                 required: tuple[str, ...] = ()) -> DataFrame:
    """`(path, written, header, line_no, cells)` of every record but the headers.

    `file_of` gives the logical file of a path; records are numbered from 1 through all of
    its parts, in name order.  A header without a `required` column is an error.
    """
    checkpoint_root(spark)
    lines = read_lines(spark, paths)
    # Starting from a table of the caller's session keeps the results in that session.
    ours = spark.createDataFrame([], lines.schema).union(lines)
    index = (ours.mapInArrow(survey, from_arrow_schema(SURVEYED))
             .groupBy(file_of(F.col("path"))).applyInArrow(chain, from_arrow_schema(INDEXED))
             .withColumn("header", cells(F.col("header"))))
    fault = F.coalesce("fault", F.when(F.element_at("header", -1).isNotNull(), F.lit(f"more than {WIDEST} columns")),
                       *[F.when(F.array_position("header", c) == 0, F.lit(f"no {c} column")) for c in required])
    index = (index.withColumn("fault", F.when(fault.isNotNull(), F.raise_error(F.concat("path", F.lit(": "), fault)).cast("string")))
             .withColumn("block", F.monotonically_increasing_id()).checkpoint())
    within = index.count() <= BROADCAST_BLOCKS
    if within:
        index = F.broadcast(index)
    dealt = index.select("path", "start", "block", "inside").join(
        lines.select("path", "start", "line", F.monotonically_increasing_id().alias("row")), ["path", "start"])
    if not within:
        dealt = dealt.repartition("block").sortWithinPartitions("block", "row")
    joined = dealt.select("block", "inside", "line").mapInArrow(join_lines, from_arrow_schema(JOINED))
    record = F.when(F.col("unfinished"), F.concat_ws("\n", "record", "rest")).otherwise(F.col("record"))
    return (joined.join(index, "block").where("number > skipped")
            .select("path", "written", "header", (F.col("before") + F.col("number")).alias("line_no"), cells(record).alias("cells")))
