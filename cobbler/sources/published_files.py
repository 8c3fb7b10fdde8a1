"""The clean zone as its readers see it: whole files, each replaced or withdrawn in one step.

Every publication writes its rows to a folder of its own and then a manifest that names,
for each published file, the folder that holds its rows.  The newest manifest decides, so
readers see all of a publication or nothing, a file that fails later disappears without
anything being deleted, and a run that breaks off leaves no trace.

```
<root>/versions/v=<n>/            (source_file, run) of every published file
<root>/rows/run=<n>/dwid=<day>/   cleaned rows that publication n brought
```

Once a manifest names more than `MOST_RUNS` folders, the rows still published are brought
together in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructType

from cobbler.functions.paths import dwid_from_path
from cobbler.operators.sizing import broadcast_if_within
from cobbler.sources.fact_store import spread_by
from cobbler.sources.versions import Versions

ROW_SCHEMA = ("source_file string, id string, title string, subTitle string, url string, image string, price_sale double, "
              "price_original double, gender array<string>, age_group string, brand string, extra string")
COLUMNS = [c.split()[0] for c in ROW_SCHEMA.split(", ")]
MOST_RUNS = 200
LISTED = 1_000_000        # file names that are broadcast at most


class PublishedFiles:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.state = Versions(spark, f"{self.root}/versions")

    def files(self) -> DataFrame:
        """`(source_file, run)` of every published file, those without a row too."""
        listed = self.state.read()
        return listed if listed is not None else self.spark.createDataFrame([], "source_file string, run long")

    def read(self) -> DataFrame:
        """The rows of all published files."""
        return self._rows(self.files())

    def _rows(self, files: DataFrame) -> DataFrame:
        runs = [r["run"] for r in files.select("run").distinct().collect()]       # at most MOST_RUNS
        if not runs:
            return self.spark.createDataFrame([], ROW_SCHEMA)
        schema = StructType.fromDDL(f"{ROW_SCHEMA}, run long").add("dwid", StringType())
        rows = (self.spark.read.schema(schema).option("basePath", f"{self.root}/rows")
                .parquet(*[f"{self.root}/rows/run={run}" for run in sorted(runs)]))
        return rows.join(broadcast_if_within(files, LISTED), ["source_file", "run"], "left_semi").select(*COLUMNS)

    def publish(self, cleaned: DataFrame, verdicts: DataFrame) -> None:
        """Replace every file that `verdicts` passes by its cleaned rows, and withdraw every other one that it names.

        `verdicts` has `(source_file, passed)`.  A file that passes without a row is
        published as empty.  Files that aren't named stay as they are.
        """
        run = self.state.next()
        passing = verdicts.where("passed").select("source_file").distinct()
        self._write(cleaned.join(broadcast_if_within(passing, LISTED), "source_file", "left_semi"), run)
        others = self.files().join(broadcast_if_within(verdicts.select("source_file").distinct(), LISTED), "source_file", "left_anti")
        self.state.write(run, others.unionByName(passing.withColumn("run", F.lit(run).cast("long"))))
        files = self.files()
        if files.select("run").distinct().count() > MOST_RUNS:
            self._write(self._rows(files), run + 1)
            self.state.write(run + 1, files.select("source_file", F.lit(run + 1).cast("long").alias("run")))

    def _write(self, rows: DataFrame, run: int) -> None:
        (spread_by(rows.select(*COLUMNS).withColumn("dwid", dwid_from_path(F.col("source_file"))), ["dwid"])
         .write.mode("errorifexists").partitionBy("dwid").parquet(f"{self.root}/rows/run={run}"))
