"""A Parquet table with atomic partition-level updates."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.operators.joins import join_null_safe
from skytally.session import clone_session
from skytally.sources import files
from skytally.sources.outputs import (
    find_latest_version,
    new_version,
    write_and_read_back,
)
from skytally.sources.shared import checkpoint

# Metadata columns stored with each row: its partition label and its directory relative to the table root.
_LABEL, _PLACE = "_partition", "_place"

# Directories that receive more rows than this are shuffled in chunks of about this size.
ROWS_PER_CHUNK = 500_000

# Concurrent writers let a task write to multiple directories without sorting its rows first.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class Manifest:
    """The directory of each partition and the names of the changes already applied to the table."""

    partitions: dict[str, str] = field(default_factory=dict)
    applied: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class PartitionedTable:
    """A table in `folder`, partitioned by the label (letters, digits and dashes) that `partition` computes.

    Each change writes the affected partitions as a new version (see `outputs`), whose manifest
    references the unaffected ones at their existing paths. Overwriting partitions in place would
    leave an indistinguishable mix of old and new partitions after a failure.

    Labels that differ only after their last dash, such as the days of a month, are written sorted to one
    directory. Small partitions therefore share a file, and Parquet statistics enable data skipping.
    """

    spark: SparkSession
    folder: str
    schema: str
    partition: Column

    def exists(self) -> bool:
        """Return True if a version has been published."""
        return find_latest_version(self.spark, self.folder) is not None

    def manifest(self) -> Manifest:
        """Return the manifest of the latest version, or an empty manifest if there is none."""
        version_dir = find_latest_version(self.spark, self.folder)
        if version_dir is None:
            return Manifest()
        return Manifest(
            **json.loads(files.read_text(self.spark, f"{version_dir}/manifest.json"))
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later changes."""
        return self._scan(self.spark, self.manifest().partitions)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self._commit(
            self._shuffled_in_pieces(df), rest=Manifest(), based_on=self.manifest()
        )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: MergeFunction,
        name: str | None = None,
        gather: bool = True,
    ) -> None:
        """Replace the partitions affected by `changes_df` with `merge_fn(existing_df, changes_df)`.

        A non-idempotent change needs a `name`; later changes with the same name are skipped.
        With `gather=False`, rows are written without a shuffle or sort, so no task has to buffer its whole input.
        `merge_fn` must then start from the existing rows and call `gathered` on any rows it adds or reorders.
        """
        manifest = self.manifest()
        if name in manifest.applied:
            return
        changes_df = checkpoint(changes_df)
        affected_labels = {
            label for (label,) in changes_df.select(self.partition).distinct().collect()
        }
        if not affected_labels and name is None:
            return
        spark = (
            self.spark
            if gather
            else clone_session(self.spark, _CONCURRENT_WRITER_SETTINGS)
        )
        existing_df = self._scan(
            spark,
            {
                label: path
                for label, path in manifest.partitions.items()
                if label in affected_labels
            },
        )
        unaffected_partitions = {
            label: path
            for label, path in manifest.partitions.items()
            if label not in affected_labels
        }
        applied = manifest.applied if name is None else [*manifest.applied, name]
        merged_df = merge_fn(existing_df, changes_df)
        retained_manifest = Manifest(unaffected_partitions, applied)
        self._commit(
            self._shuffled(merged_df) if gather else merged_df,
            retained_manifest,
            based_on=manifest,
            sort=gather,
        )

    def upsert(
        self,
        changes_df: DataFrame,
        key_columns: Sequence[str],
        keep: Column | None = None,
    ) -> None:
        """Upsert rows using null-safe key matching. The key must determine the partition.

        If `keep` is given, a change for which it is false or null deletes the existing row and is not inserted.
        """

        def apply_upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            unchanged_df = join_null_safe(
                existing_df, updates_df.select(*key_columns), key_columns, "anti"
            )
            return unchanged_df.unionByName(
                updates_df if keep is None else updates_df.filter(keep)
            )

        self.merge(changes_df, apply_upsert)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Shuffle and sort rows into the storage layout, for a merge with `gather=False`."""
        return (
            self._shuffled(df)
            .withColumn(_LABEL, self.partition)
            .sortWithinPartitions(_LABEL)
            .drop(_LABEL)
        )

    def unused_folders(self) -> list[str]:
        """Return older data directories that the latest version does not reference and a retention job may delete."""
        latest_dir = find_latest_version(self.spark, self.folder) or ""
        referenced_paths = set(self.manifest().partitions.values())
        older_versions = (
            name
            for name in files.list_child_names(self.spark, self.folder)
            if f"{self.folder}/{name}" < latest_dir
        )
        return [
            f"{self.folder}/{version}/data/{name}"
            for version in older_versions
            for name in files.list_child_names(
                self.spark, f"{self.folder}/{version}/data", "period="
            )
            if f"{version}/data/{name}" not in referenced_paths
        ]

    def _shuffled(self, df: DataFrame) -> DataFrame:
        """Rebalance rows so that a small directory is written as one file and a large one is split."""
        return (
            df.withColumn(_PLACE, _extract_period(self.partition))
            .hint("rebalance", _PLACE)
            .drop(_PLACE)
        )

    def _shuffled_in_pieces(self, df: DataFrame) -> DataFrame:
        """Like `_shuffled`, but count the rows first and split large directories at label boundaries.

        Spark cannot split one map task's output for a single key, which for sorted input is the task's entire input.
        """
        label = F.col(_LABEL)
        running_count = F.sum("count").over(
            Window.partitionBy(_extract_period(label)).orderBy(label)
        )
        chunk_id = F.hash(
            _extract_period(label), F.floor(running_count / ROWS_PER_CHUNK)
        )
        chunks_df = (
            df.groupBy(self.partition.alias(_LABEL))
            .count()
            .select(label, chunk_id.alias(_PLACE))
        )
        chunked_df = df.withColumn(_LABEL, self.partition).join(
            F.broadcast(chunks_df), _LABEL, "left"
        )
        return chunked_df.drop(_LABEL).hint("rebalance", _PLACE).drop(_PLACE)

    def _scan(self, spark: SparkSession, partitions: Mapping[str, str]) -> DataFrame:
        if not partitions:
            # limit(0) lets the optimizer detect the empty relation and eliminate joins against it.
            return spark.createDataFrame([], self.schema).limit(0)
        data_dirs = sorted({f"{self.folder}/{path}" for path in partitions.values()})
        df = spark.read.schema(
            f"{self.schema}, {_LABEL} string, {_PLACE} string"
        ).parquet(*data_dirs)
        is_current = _is_in(
            f"{_PLACE} || '/' || {_LABEL}",
            (f"{path}/{label}" for label, path in partitions.items()),
        )
        return df.filter(_is_in(_LABEL, partitions) & is_current).drop(_LABEL, _PLACE)

    def _commit(
        self, df: DataFrame, rest: Manifest, based_on: Manifest, sort: bool = True
    ) -> None:
        """Publish a new version containing `df` and the partitions retained in `rest`."""
        with new_version(self.spark, self.folder) as version_dir:
            written_partitions = self._write_partitions(df, f"{version_dir}/data", sort)
            if conflicts := written_partitions.keys() & rest.partitions.keys():
                raise ValueError(
                    f"a change would overwrite partitions that it has not read: {sorted(conflicts)}"
                )
            if self.manifest() != based_on:
                raise RuntimeError(
                    f"another job changed {self.folder} in the meantime; run this one again"
                )
            manifest = Manifest(rest.partitions | written_partitions, rest.applied)
            files.write_text(
                self.spark,
                f"{version_dir}/manifest.json",
                json.dumps(asdict(manifest), indent=1),
            )

    def _write_partitions(
        self, df: DataFrame, target_dir: str, sort: bool
    ) -> dict[str, str]:
        """Write `df` and return each partition label's path relative to the table root."""
        relative_path = F.concat(
            F.lit(f"{target_dir.removeprefix(f'{self.folder}/')}/period="), "period"
        )
        partition_columns = {
            _LABEL: self.partition,
            "period": _extract_period(self.partition),
        }
        labeled_df = df.to(StructType.fromDDL(self.schema)).withColumns(
            partition_columns
        )
        output_df = (
            labeled_df.sortWithinPartitions("period", _LABEL) if sort else labeled_df
        ).withColumn(_PLACE, relative_path)
        return dict(
            write_and_read_back(output_df, target_dir, ["period"])
            .select(_LABEL, _PLACE)
            .distinct()
            .collect()
        )


def _extract_period(label: Column) -> Column:
    return F.regexp_replace(label, "-[^-]*$", "")


def _is_in(expression: str, values: Iterable[str]) -> Column:
    """Build an IN predicate without the per-value JVM call that `isin` makes."""
    return F.expr(f"{expression} IN ({', '.join(map(repr, values))})")
