"""The warehouse catalog: layered databases, their tables, views and replacements.

Layers follow the warehouse's data flow:

* raw        - typed copies of the bulk exports (ORC; reviews partitioned by review_year)
* transform  - staging views over the raw tables, the business dimension and the review fact
* staging    - the model forms of the staging views
* analytics  - the top-rated ranking

Every table is a folder of versions under ``root``. A write makes a new version beside the old one and only
then points the table to it, so readers see the old rows or the new ones, and a write that stops midway changes
nothing. Whoever knows the root finds the newest complete version of every table, and the stored views, there.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import REVIEW_COLUMNS, struct_of
from starmart.session import new_run_id, warehouse_dir


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str
    raw_db: str = "raw"
    transform_db: str = "transform"
    analytics_db: str = "analytics"
    staging_db: str = "staging"
    #: Versions that this object wrote, per table, oldest first.
    written: dict[str, list[str]] = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def isolated(cls, spark: SparkSession, root: str | None = None, prefix: str = "starmart"):
        """A warehouse whose databases and folders belong to this run alone.

        ``root`` defaults to a new folder inside ``spark.sql.warehouse.dir``; database names
        carry the same run id, so repeated runs in one session do not collide.
        """
        run = new_run_id()
        base = root or f"{warehouse_dir(spark).rstrip('/')}/{prefix}_{run}"
        return cls(spark, base, f"{prefix}_{run}_raw", f"{prefix}_{run}_transform",
                   f"{prefix}_{run}_analytics", f"{prefix}_{run}_staging")

    # -- names -----------------------------------------------------------------------------
    def raw(self, table: str) -> str:
        return f"{self.raw_db}.{table}"

    def transform(self, table: str) -> str:
        return f"{self.transform_db}.{table}"

    def analytics(self, table: str) -> str:
        return f"{self.analytics_db}.{table}"

    def staging(self, table: str) -> str:
        return f"{self.staging_db}.{table}"

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def stored(self, *parts: str) -> bool:
        """Whether Spark has completed a folder under the root."""
        return "_SUCCESS" in self._listed(self.path(*parts))

    # -- databases and relations ----------------------------------------------------------------
    def ensure_database(self, database: str) -> None:
        """CREATE DATABASE IF NOT EXISTS, located under the warehouse root."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} "
                       f"LOCATION '{self.path(database + '.db')}'")

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(name)

    def refresh(self, name: str) -> None:
        """Drop cached metadata and file listings of a relation, when it exists."""
        if self.exists(name):
            self.spark.catalog.refreshTable(name)

    # -- tables ----------------------------------------------------------------------------------
    def write_table(self, df: DataFrame, name: str, fmt: str = "parquet",
                    compression: str = "snappy", partition_by=None, options=None) -> DataFrame:
        """Replace a table (all partitions) and return it read back from the catalog.

        ``df`` may be computed from the table itself. The rows go to a new version folder, which counts once
        Spark has marked it as complete. Of the versions that this object wrote, the last two stay, so
        readers that started on the one before can finish. Versions of earlier applications are never
        removed; ``superseded`` lists them.
        """
        self.ensure_database(name.split(".")[0])
        if partition_by:
            # Few files per partition however many tasks read the input; large ones are split.
            df = df.hint("rebalance", *partition_by)
        table_options = {"compression": compression, **(options or {})}
        newest = max((int(version[1:7]) for version in self._versions(name)), default=0)
        folder = f"{self.table_location(name)}/v{newest + 1:06d}-{new_run_id()}"
        df.write.format(fmt).options(**table_options).partitionBy(*(partition_by or ())).save(folder)
        self._point(name, folder, df, fmt, partition_by or (), table_options)
        versions = self.written.setdefault(name, [])
        versions.append(folder)
        while len(versions) > 2:
            jvm, fs = self._fs()
            fs.delete(jvm.org.apache.hadoop.fs.Path(versions.pop(0)), True)
        return self.spark.table(name)

    def table_location(self, name: str) -> str:
        """The folder of a table's versions: ``<root>/<database>.db/<table>``."""
        database, table = name.split(".")
        return self.path(f"{database}.db", table)

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return jvm, jvm.org.apache.hadoop.fs.Path(self.root).getFileSystem(conf)

    def _listed(self, folder: str) -> list[str]:
        jvm, fs = self._fs()
        path = jvm.org.apache.hadoop.fs.Path(folder)
        return sorted(status.getPath().getName() for status in fs.listStatus(path)) if fs.exists(path) else []

    def _versions(self, name: str, complete: bool = False) -> list[str]:
        """Names of a table's version folders, oldest first."""
        folder = self.table_location(name)
        found = [version for version in self._listed(folder) if version.startswith("v")]
        return [version for version in found if not complete or "_SUCCESS" in self._listed(f"{folder}/{version}")]

    def superseded(self) -> list[str]:
        """Version folders that no table uses any more, for whoever looks after the storage to remove."""
        return [f"{self.table_location(name)}/{version}" for name, _, _ in self._layouts()
                for version in self._versions(name, complete=True)[:-1]]

    def _point(self, name: str, folder: str, df: DataFrame, fmt: str, partition_by, options) -> None:
        """Make ``folder`` the table's location.

        That is one change in the catalog where columns stay as they are. A partitioned table's partitions have
        locations of their own, so it is registered anew beside the old one and takes over its name.
        """
        columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema]
        if self.exists(name) and not partition_by and columns == [
                f"`{f.name}` {f.dataType.simpleString()}" for f in self.spark.table(name).schema]:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        else:
            incoming = f"{name}__{new_run_id()}"
            opts = ", ".join(f"'{k}' '{v}'" for k, v in options.items())
            partitioned = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
            self.spark.sql(f"CREATE TABLE {incoming} ({', '.join(columns)}) USING {fmt} OPTIONS ({opts})"
                           f"{partitioned} LOCATION '{folder}'")
            if partition_by:
                self.spark.sql(f"MSCK REPAIR TABLE {incoming}")
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.sql(f"ALTER TABLE {incoming} RENAME TO {name}")
        self.refresh(name)

    def _layouts(self) -> list[tuple[str, str, tuple]]:
        """(name, format, partition columns) of the tables a warehouse holds."""
        return [(self.raw("businesses"), "orc", ()), (self.raw("reviews"), "orc", ("review_year",)),
                (self.raw("business_changes"), "parquet", ()),
                *((self.transform(table), "parquet", ())
                  for table in ("business_review_stats", "dim_business", "fact_reviews", "business_history",
                                "reviewer_sketches")),
                (self.analytics("top_rated_businesses"), "parquet", ())]

    def reattach(self) -> list[str]:
        """Register what earlier applications stored under this root; returns the names of the tables.

        Only tables that the catalog does not know are registered, each with its newest complete version,
        and then the stored views over them.
        """
        found = []
        for name, fmt, partition_by in self._layouts():
            self.ensure_database(name.split(".")[0])
            if not self.exists(name) and (versions := self._versions(name, complete=True)):
                folder = f"{self.table_location(name)}/{versions[-1]}"
                reader = self.spark.read.format(fmt)
                # The partition column's type cannot be read off an empty table.
                rows = (reader.schema(struct_of(REVIEW_COLUMNS)) if partition_by else reader).load(folder)
                self._point(name, folder, rows, fmt, partition_by, {"compression": "snappy"})
                found.append(name)
        for name in self._listed(self.path("views")):
            if not self.exists(name):
                select_sql = self.spark.read.text(self.path("views", name), wholetext=True).first()[0]
                self.create_view(name, select_sql, store=False)
        return found

    def detach(self) -> None:
        """Forget all databases of this warehouse in the catalog, as when an application ends. Files stay."""
        for database in (self.raw_db, self.transform_db, self.analytics_db, self.staging_db):
            if self.spark.catalog.databaseExists(database):
                for table in self.spark.catalog.listTables(database):
                    if not table.isTemporary:
                        kind = "VIEW" if table.tableType == "VIEW" else "TABLE"
                        self.spark.sql(f"DROP {kind} {database}.{table.name}")

    def table_from_query(self, name: str, select_sql: str, fmt: str = "parquet",
                         compression: str = "snappy") -> DataFrame:
        """Rebuild a table from a SQL SELECT (CTEs allowed)."""
        return self.write_table(self.spark.sql(select_sql), name, fmt, compression)

    # -- views -----------------------------------------------------------------------------------
    def create_view(self, name: str, select_sql: str, store: bool = True) -> DataFrame:
        """CREATE OR REPLACE VIEW in the catalog, creating its database first.

        Its SELECT is stored under the root too, for applications whose catalog does not know the view.
        """
        self.ensure_database(name.split(".")[0])
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {select_sql}")
        if store:
            jvm, fs = self._fs()
            file = fs.create(jvm.org.apache.hadoop.fs.Path(self.path("views", name)), True)
            try:
                file.write(bytearray(select_sql.encode()))
            finally:
                file.close()
        return self.spark.table(name)

    def preview(self, name: str, columns, n: int = 5):
        """A few rows of chosen columns, for a quick manual look (bounded by ``n``)."""
        return self.spark.table(name).select(*columns).take(n)
