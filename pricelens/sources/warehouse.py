"""Published Parquet tables and views.

A table is replaced by writing a new directory and then committing it as the current version.
Readers therefore never see a partial write, a failed job leaves the previous version in place,
and a job can read the table it is replacing. Nothing is ever deleted.

A merge writes only the changed rows, as a patch applied to the base data (merge-on-read).
A large merge rewrites the table to a new directory instead, with change metadata on each row.

    <root>/<layer>/<table>/data-<id>/              Parquet files of a full table or a patch
    <root>/<layer>/<table>/_versions/<number>.json manifest of the directories in one version
"""

import json
import re
import uuid
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.frames import empty_frame
from pricelens.operators.joins import fits_broadcast_count, keys_match
from pricelens.sources.catalog import (
    create_database,
    register_external_table,
    create_or_replace_view,
)
from pricelens.sources.sinks import write_clustered
from pricelens.sources.storage import StoragePath
from pricelens.tables import Table

# A table with this many patches is compacted before another patch is added.
MAX_PATCHES = 32


class MissingTableError(LookupError):
    """The table has not been published yet."""


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: a base directory and its ordered ``patches``, with their row counts.

    ``note`` is writer-defined metadata, committed atomically with the data. If ``lists_removed``
    is set, the base directory also holds tombstones marked ``removed``, which reads filter out.
    """

    number: int
    folder: str
    note: str | None = None
    patches: dict[str, int] = field(default_factory=dict)
    lists_removed: bool = False


class Warehouse:
    """Manages the tables under a root directory, with one catalog database per layer.

    Concurrent writes to the same table are not supported.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str = "pricelens"):
        if not re.fullmatch(r"[A-Za-z]\w*", namespace, re.ASCII):
            raise ValueError(f"not a valid namespace: {namespace!r}")
        self.spark = spark
        self.root = StoragePath(spark, root).qualified()
        self.namespace = namespace

    def folder(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def catalog_name(self, table: Table) -> str:
        """Return the table's qualified name in the catalog."""
        return f"{self.namespace}_{table.layer}.{table.name}"

    def view_name(self, name: str) -> str:
        """Return the SQL name of a session-scoped staging view."""
        return f"{self.namespace}_{name}"

    def current(self, table: Table) -> TableVersion | None:
        """Return the table's current version, or ``None`` if it is unpublished."""
        versions_dir = self._versions(table)
        latest = versions_dir.last_name("*.json")
        return (
            TableVersion(**json.loads((versions_dir / latest).read_text()))
            if latest
            else None
        )

    def note(self, table: Table) -> str | None:
        """Return the note published with the table's current version."""
        version = self.current(table)
        return version.note if version else None

    def require(self, table: Table) -> TableVersion:
        """Return the table's current version, or raise ``MissingTableError``."""
        version = self.current(table)
        if version is None:
            raise MissingTableError(
                f"{table.name} has not been published under {self.root}"
            )
        return version

    def read(self, table: Table) -> DataFrame:
        """Read the current snapshot. Later versions do not affect the returned DataFrame."""
        return self.read_version(table, self.require(table))

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame with its schema if it is unpublished."""
        version = self.current(table)
        return (
            self.read_version(table, version)
            if version
            else empty_frame(self.spark, table.ddl)
        )

    def read_version(self, table: Table, version: TableVersion) -> DataFrame:
        """Read a specific version, whether published or staged."""
        if version.lists_removed:
            flagged_df = self.spark.read.schema(
                f"{table.ddl}, removed boolean"
            ).parquet(version.folder)
            base_df = flagged_df.filter("NOT removed").drop("removed")
        else:
            base_df = table.scan(self.spark, version.folder)
        if not version.patches:
            return base_df
        reader = self.spark.read.schema(f"{table.ddl}, removed boolean, patch_no int")
        patches_df = reader.parquet(self._patch_folders(table, version))
        return self.spark.sql(
            _build_merge_on_read_sql(table, version), whole=base_df, patches=patches_df
        )

    def replace(self, table: Table, df: DataFrame, note: str | None = None) -> None:
        """Replace the table's contents with ``df``."""
        self.publish(table, self.stage(table, df, note))

    def stage(
        self, table: Table, df: DataFrame, note: str | None = None
    ) -> TableVersion:
        """Write the next version of a table without publishing it."""
        version_number = self._next_number(table)
        output_dir = f"{self.folder(table)}/{_generate_data_dir_name()}"
        write_clustered(table.conform(df), output_dir, table.cluster_by)
        return TableVersion(version_number, output_dir, note)

    def stage_patch(
        self, table: Table, changes_df: DataFrame
    ) -> tuple[TableVersion | None, DataFrame]:
        """Stage ``get_changed_rows`` output. Return the new version, if any, and the changes."""
        current_version = version = self.current(table)
        if version is None:
            version = self.stage(table, changes_df)
            previous = F.lit(None).cast(changes_df.schema["previous"].dataType)
            insert_metadata = {"previous": previous, "removed": F.lit(False)}
            return version, self.read_version(table, version).withColumns(
                insert_metadata
            )
        if len(version.patches) >= MAX_PATCHES:
            version = self.stage(table, self.read_version(table, version), version.note)
        version_number = self._next_number(table)
        patch_name = _generate_data_dir_name()
        output_dir = f"{self.folder(table)}/{patch_name}"
        write_clustered(
            changes_df.withColumn("patch_no", F.lit(version_number)),
            output_dir,
            table.cluster_by,
        )
        written_df = self.spark.read.schema(changes_df.schema).parquet(output_dir)
        if row_count := written_df.count():
            version = replace(
                version,
                number=version_number,
                patches={**version.patches, patch_name: row_count},
            )
        return (None if version == current_version else version), written_df

    def stage_revision(
        self, table: Table, df: DataFrame
    ) -> tuple[TableVersion | None, DataFrame]:
        """Stage a full rewrite from presorted rows with ``changed``, ``previous`` and ``removed``.

        Return the new version (``None`` if nothing changed) and the written rows.
        """
        version_number = self._next_number(table)
        output_dir = f"{self.folder(table)}/{_generate_data_dir_name()}"
        write_clustered(df, output_dir, table.cluster_by, sort=False)
        written_df = self.spark.read.schema(df.schema).parquet(output_dir)
        has_changes, has_deletes = written_df.agg(
            F.bool_or("changed"), F.bool_or("removed")
        ).first()
        version = TableVersion(
            version_number,
            output_dir,
            self.note(table),
            lists_removed=bool(has_deletes),
        )
        return (version if has_changes else None), written_df

    def publish(self, table: Table, version: TableVersion) -> None:
        """Commit a staged version. Fails if another version was published since it was staged."""
        manifest_path = self._versions(table) / f"{version.number:010d}.json"
        manifest_path.write_text(json.dumps(asdict(version)))
        self.register(table, version)

    def attach(self, table: Table, location: str) -> None:
        """Publish existing Parquet data as the table, without copying or modifying it."""
        data_dir = StoragePath(self.spark, location).qualified()
        self.publish(table, TableVersion(self._next_number(table), data_dir))

    def publish_view(self, name: str, df: DataFrame) -> None:
        df.createOrReplaceTempView(self.view_name(name))

    def read_view(self, name: str) -> DataFrame:
        return self.spark.table(self.view_name(name))

    def register(self, table: Table, version: TableVersion) -> None:
        """Register a version in the catalog, creating the layer's database if it is missing."""
        name = self.catalog_name(table)
        create_database(
            self.spark, name.partition(".")[0], f"{self.root}/{table.layer}"
        )
        if version.patches or version.lists_removed:
            paths = {
                "whole": version.folder,
                "patches": self._patch_folders(table, version),
            }
            sources = {
                key: f"parquet.`{path.replace('`', '``')}`"
                for key, path in paths.items()
            }
            if version.lists_removed:
                sources["whole"] = (
                    f"(SELECT * FROM {sources['whole']} WHERE NOT removed)"
                )
            create_or_replace_view(
                self.spark,
                name,
                _build_merge_on_read_sql(table, version).format(**sources),
            )
        else:
            register_external_table(self.spark, name, table.ddl, version.folder)

    def unused_folders(self, table: Table) -> list[str]:
        """List data directories not referenced by the current version, for a retention job."""
        table_dir = self.folder(table)
        version = self.current(table)
        referenced = (
            {version.folder.removeprefix(f"{table_dir}/"), *version.patches}
            if version
            else set()
        )
        dir_names = StoragePath(self.spark, table_dir).names("data-*")
        return [f"{table_dir}/{name}" for name in dir_names if name not in referenced]

    def _versions(self, table: Table) -> StoragePath:
        return StoragePath(self.spark, f"{self.folder(table)}/_versions")

    def _next_number(self, table: Table) -> int:
        version = self.current(table)
        return version.number + 1 if version else 1

    def _patch_folders(self, table: Table, version: TableVersion) -> str:
        return f"{self.folder(table)}/{{{','.join(version.patches)}}}"


def _generate_data_dir_name() -> str:
    return f"data-{uuid.uuid4().hex}"


def _build_merge_on_read_sql(table: Table, version: TableVersion) -> str:
    """Build SQL that applies ``{patches}`` to ``{whole}``, using the latest patch for each key."""
    columns = ", ".join(table.columns)
    key_columns = ", ".join(table.key)
    if not version.patches:
        return f"SELECT {columns} FROM {{whole}} AS whole"
    join_keys = (
        [f"{alias}.{name}" for name in table.key] for alias in ("whole", "patch")
    )
    join_hint = (
        "BROADCAST" if fits_broadcast_count(sum(version.patches.values())) else "MERGE"
    )
    return f"""
        SELECT /*+ {join_hint}(patch) */ {columns}
        FROM {{whole}} AS whole ANTI JOIN {{patches}} AS patch ON {keys_match(*join_keys)}
        UNION ALL
        SELECT {columns} FROM (
            SELECT *, row_number()
                OVER (PARTITION BY xxhash64({key_columns}), {key_columns} ORDER BY patch_no DESC) AS recency
            FROM {{patches}}
        )
        WHERE recency = 1 AND NOT removed
    """
