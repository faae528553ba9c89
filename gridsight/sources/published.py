"""Tables that change as a whole: a reader sees each change complete or not at all.

Every write goes to a version folder of its own,

    <base>/<table>/version=<version>/date=<date>/...

and counts for nothing until a revision of the manifest names it.  The manifest lists,
for every table and date, the version in force.  A new revision takes effect in one
step, for all tables and dates that it changes, and can note a step of a longer job as done
in the same moment.  So a job that stops halfway leaves readers on the former revision, and
the next run knows where to go on.

Several jobs may publish to a base folder at the same time: a revision gets its number in one
step, and the job that comes second builds its own on top of the first one's.  Of two versions of
the same date the later one stays, so only one job at a time may merge into stored rows.
Version folders that no revision needs any more stay, as readers may still use them;
`superseded` lists them for the storage's own clean-up.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

ENTRIES = "table string, date date, version string, note string"


@dataclass(frozen=True)
class Entry:
    """The version in force of one date of a table, or of a whole table without dates."""
    table: str
    date: date | None
    version: str
    note: str | None = None


@dataclass(frozen=True)
class Written:
    """Rows in their version folder that no reader sees yet; `rows` reads them back."""
    entries: list[Entry]
    rows: DataFrame
    replaces: list[date] = field(default_factory=list)


def _children(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder of any storage that Spark reads; none if it does not exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in files.listStatus(path)) if files.exists(path) else []


def _moved(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder in one step; False if there is already something at `target`."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    old, new = hadoop.Path(source), hadoop.Path(target)
    conf = spark._jsc.hadoopConfiguration()
    files = old.getFileSystem(conf)
    try:
        hadoop.FileContext.getFileContext(files.getUri(), conf).rename(
            old, new, spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0))
    except Py4JJavaError:
        if files.exists(new):
            return False
        raise
    return True


@dataclass(frozen=True)
class PublishedTables:
    """The tables below one base folder."""
    base: str

    def _revisions(self, spark: SparkSession) -> list[str]:
        """The folders of all revisions in order, also of those that were never completed."""
        return [n for n in _children(spark, f"{self.base}/manifest") if n.startswith("revision=")]

    def entries(self, spark: SparkSession) -> list[Entry]:
        """What is in force: a row for each table and date, so as many as the calendar has."""
        for name in reversed(self._revisions(spark)):
            folder = f"{self.base}/manifest/{name}"
            if "_SUCCESS" in _children(spark, folder):
                return [Entry(*r) for r in spark.read.schema(ENTRIES).parquet(folder).collect()]
        return []

    def dates(self, spark: SparkSession, table: str) -> list[date]:
        """The dates that a table has, in order."""
        return sorted(e.date for e in self.entries(spark) if e.table == table and e.date)

    def read(self, spark: SparkSession, table: str, dates: list | None = None) -> DataFrame | None:
        """The table as published, or only its `dates`, whose folders alone are listed and read.  None if there is nothing."""
        found = [e for e in self.entries(spark) if e.table == table and (dates is None or e.date in dates)]
        if not found:
            return None
        rows = self._open(spark, found)
        return rows.drop(*[c for c in rows.columns if c.startswith("_")])

    def _open(self, spark: SparkSession, entries: list[Entry]) -> DataFrame:
        folder = f"{self.base}/{entries[0].table}"
        paths = [f"{folder}/version={e.version}" + (f"/date={e.date}" if e.date else "") for e in entries]
        return spark.read.option("basePath", folder).parquet(*paths).drop("version")

    def write(self, df: DataFrame, table: str, dates: list | None = None, note: str | None = None, dealt: bool = False) -> Written | None:
        """Write the next version of a table, or of the dates that `df` has, for a later `switch`.

        With `dates`, those are replaced too that `df` has no rows for.  A table without a
        `date` column is replaced as a whole.  None if there is nothing to write.  `dealt` rows
        are in tasks of few dates each already and are written as they are.  Columns whose names
        begin with an underscore are for the job that writes them: `rows` has them, readers do not.
        """
        spark, version = df.sparkSession, uuid.uuid4().hex
        folder = f"{self.base}/{table}/version={version}"
        if "date" not in df.columns:
            df.write.parquet(folder)
            entries = [Entry(table, None, version, note)]
            return Written(entries, self._open(spark, entries))
        (df if dealt else df.hint("rebalance", "date")).write.partitionBy("date").parquet(folder)
        there = [date.fromisoformat(n.split("=")[1]) for n in _children(spark, folder) if n.startswith("date=")]
        entries = [Entry(table, d, version, note) for d in there]
        rows = self._open(spark, entries) if entries else df.limit(0)
        return Written(entries, rows, [d for d in dates or [] if d not in there])

    def switch(self, spark: SparkSession, *written: Written, done: str | None = None) -> None:
        """Put versions in force, and note the step `done`, all in one revision."""
        changes = [e for w in written for e in w.entries]
        if done:
            changes.append(Entry("steps done", None, "", done))
        gone = {(e.table, e.date) for e in changes if e.table != "steps done"}
        gone |= {(w.entries[0].table, d) for w in written if w.entries for d in w.replaces}
        while True:
            last = max((int(n.split("=")[1]) for n in self._revisions(spark)), default=0)
            kept = [e for e in self.entries(spark) if (e.table, e.date) not in gone]
            rows = [(e.table, e.date, e.version, e.note) for e in [*kept, *changes]]
            draft = f"{self.base}/manifest/draft={uuid.uuid4().hex}"
            spark.createDataFrame(rows, ENTRIES).coalesce(1).write.parquet(draft)
            if _moved(spark, draft, f"{self.base}/manifest/revision={last + 1:010d}"):
                return

    def publish(self, df: DataFrame, table: str, dates: list | None = None, note: str | None = None, done: str | None = None,
                dealt: bool = False) -> None:
        """Write a table's next version and put it in force."""
        self.switch(df.sparkSession, self.write(df, table, dates, note, dealt), done=done)

    def is_done(self, spark: SparkSession, step: str) -> bool:
        return any(e.table == "steps done" and e.note == step for e in self.entries(spark))

    def superseded(self, spark: SparkSession) -> list[str]:
        """Version folders that the latest revision does not use."""
        used = {(e.table, e.version) for e in self.entries(spark)}
        return [f"{self.base}/{table}/{name}" for table in _children(spark, self.base) if table != "manifest"
                for name in _children(spark, f"{self.base}/{table}")
                if name.startswith("version=") and (table, name.split("=")[1]) not in used]
