"""Keep per-directory merged output current as files arrive, run after run.

State lives in one folder, and nothing in it is ever rewritten or removed:

* ``{state}/lines/run=<k>/attempt=<a>/dir_bucket=<b>/``  distinct lines first
  added by attempt a of run k (``input_dir``, ``value``, ``added_at``), in one
  of ``n_buckets`` folders by a hash of the directory
* ``{state}/files/run=<k>/attempt=<a>/``  the files that attempt merged
  (``file_id``, ``input_dir``)
* ``{state}/commits/run=<k>/attempt=<a>/``  one row, written last: the run's
  commit record. Finding the committed runs reads one row per run, not the
  file manifests.

A run merges only listed, visible files absent from every committed
manifest, and appends only lines that committed output lacks or has with a
later ``added_at``. Reading takes the smallest ``added_at`` of each line, so
neither a file listed late nor two runs that overlap leave a line twice. An attempt
that stopped before its commit record was written is not committed: its
lines and manifest are never read, and the rerun takes the same run number
in a new attempt folder, so no line is stored twice and none is lost.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..sources.manifest import line_records, visible_files

#: New files whose ids are sent to every task (8 bytes each); with more, all lines are shuffled.
MAX_BROADCAST_FILES = 4_000_000


def dir_bucket(input_dir, n_buckets: int):
    """The state folder of a directory: a hash of its path modulo ``n_buckets``.
    Folders stay at runs x buckets however many directories there are."""
    col = F.col(input_dir) if isinstance(input_dir, str) else input_dir
    return F.pmod(F.xxhash64(col), F.lit(n_buckets)).cast("int")


class IncrementalMerge:
    def __init__(self, spark: SparkSession, state_dir: str, n_buckets: int = 64):
        self.spark = spark
        self.n_buckets = n_buckets
        self.state_dir = state_dir.rstrip("/")
        self.lines_path = f"{self.state_dir}/lines"
        self.files_path = f"{self.state_dir}/files"
        self.commits_path = f"{self.state_dir}/commits"
        if self._exists(self.commits_path):
            # The state keeps the number of buckets it was begun with.
            kept = self.spark.read.schema("n_buckets int").parquet(self.commits_path).agg(F.max("n_buckets")).first()[0]
            self.n_buckets = kept or n_buckets

    def _exists(self, path: str) -> bool:
        try:
            self.spark.read.parquet(path).limit(0).collect()
            return True
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
                return False
            raise

    def _manifests(self) -> DataFrame:
        return (self.spark.read.schema("file_id bigint, input_dir string, run int, attempt string")
                .parquet(self.files_path))

    def commits(self) -> list[tuple[int, str]]:
        """(run, attempt) of every committed run, one row per run."""
        if not self._exists(self.commits_path):
            return []
        rows = (self.spark.read.schema("committed boolean, run int, attempt string")
                .parquet(self.commits_path).select("run", "attempt").collect())
        return sorted((int(r.run), r.attempt) for r in rows)

    def last_run(self) -> int:
        """The highest committed run (0 before the first run)."""
        commits = self.commits()
        return commits[-1][0] if commits else 0

    def committed_files(self, commits: list[tuple[int, str]]) -> DataFrame | None:
        """Files merged by the committed attempts (partition-pruned)."""
        if not commits:
            return None
        return self._manifests().where(F.col("attempt").isin([a for _, a in commits]))

    def output(self, commits: list[tuple[int, str]] | None = None,
               dirs: list[str] | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The merged state: lines of committed attempts only (``input_dir``,
        ``value``, ``added_at``), optionally of some directories only. The
        attempt and bucket filters prune folders; only the touched buckets of
        committed attempts are read."""
        commits = self.commits() if commits is None else commits
        if not commits:
            return self.spark.createDataFrame([], "input_dir string, value binary, added_at timestamp_ntz")
        lines = (self.spark.read
                 .schema("input_dir string, value binary, added_at timestamp_ntz, "
                         "run int, attempt string, dir_bucket int")
                 .parquet(self.lines_path))
        lines = lines.where(F.col("attempt").isin([a for _, a in commits]))
        if buckets is not None:
            lines = lines.where(F.col("dir_bucket").isin(buckets))
        if dirs is not None:
            lines = lines.where(F.col("input_dir").isin(dirs))
        return lines.groupBy("input_dir", "value").agg(F.min("added_at").alias("added_at"))

    def plan(self, listing: DataFrame, lines: DataFrame):
        """Run number, new files and the lines they add (lazy)."""
        commits = self.commits()
        last = commits[-1][0] if commits else 0
        run = last + 1
        files = visible_files(listing).select("file_id", "input_dir")
        done = self.committed_files(commits)
        new_files = files if done is None else files.join(done.select("file_id"), "file_id", "left_anti")
        # One row per new file, used three times (touched directories, new
        # lines, manifest): kept once instead of recomputing the anti-join.
        new_files = new_files.persist(StorageLevel.MEMORY_AND_DISK)
        new_listing = listing.join(new_files.select("file_id"), "file_id", "left_semi")
        if new_files.count() <= MAX_BROADCAST_FILES:
            # Lines of files merged before are dropped where they are read.
            lines = lines.join(F.broadcast(new_files.select("file_id")), "file_id", "left_semi")
        recs = line_records(new_listing, lines, file_columns=("input_dir", "arrived_at"))
        fresh = recs.groupBy("input_dir", "value").agg(F.min("arrived_at").alias("added_at"))
        if last > 0:
            # Only directories that received new files can gain lines, so
            # only their buckets of committed attempts are read (a stopped
            # attempt's folder is pruned away). The directory list is one row
            # per directory, like the paths a directory reader is given.
            touched = (new_files.select("input_dir", dir_bucket("input_dir", self.n_buckets).alias("b"))
                                .distinct().collect())
            seen = self.output(commits, [r.input_dir for r in touched],
                               sorted({r.b for r in touched})).withColumnRenamed("added_at", "seen_at")
            fresh = (fresh.join(seen, ["input_dir", "value"], "left")
                          .where(F.col("seen_at").isNull() | (F.col("added_at") < F.col("seen_at")))
                          .drop("seen_at"))
        return run, new_files, fresh

    def write_lines(self, run: int, attempt: str, fresh: DataFrame) -> None:
        bucketed = fresh.withColumn("dir_bucket", dir_bucket("input_dir", self.n_buckets))
        (bucketed.hint("rebalance", "dir_bucket").write.mode("errorifexists")
                 .partitionBy("dir_bucket").parquet(f"{self.lines_path}/run={run}/attempt={attempt}"))

    def write_manifest(self, run: int, attempt: str, new_files: DataFrame) -> None:
        new_files.write.mode("errorifexists").parquet(f"{self.files_path}/run={run}/attempt={attempt}")
        new_files.unpersist()

    def commit(self, run: int, attempt: str) -> None:
        """Write the one-row commit record; until then the attempt does not count."""
        (self.spark.createDataFrame([(True, self.n_buckets)], "committed boolean, n_buckets int").coalesce(1).write
             .mode("errorifexists").parquet(f"{self.commits_path}/run={run}/attempt={attempt}"))

    def run(self, listing: DataFrame, lines: DataFrame) -> int:
        """Merge files that arrived since the last committed run; returns its number."""
        run, new_files, fresh = self.plan(listing, lines)
        attempt = new_attempt()
        self.write_lines(run, attempt, fresh)
        self.write_manifest(run, attempt, new_files)
        self.commit(run, attempt)
        return run


def new_attempt() -> str:
    """A fresh attempt id: every attempt writes its own folders."""
    return uuid.uuid4().hex[:16]
