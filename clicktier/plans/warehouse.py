"""The warehouse: five Parquet tables and two views in the Spark catalog.

events_hot    recent events, partitioned by (year, month, day); first write wins per (ip, time)
events_cold   archived events, same layout, no key enforced
profiles      one row per visitor address, written once
tag_frequent_video, tag_new_visitors   one snapshot of members per run date
event_view    hot rows at or after the boundary month, placed cold rows before it
event_external_view   event_view joined with the visitor's profile

The boundary month and the start of the hot tier's admission window are kept
beside the data as small append-only state tables, so a new session (or a new
catalog) can register the warehouse again with ``Warehouse.open``. All deletion
happens through Spark's own static ``INSERT OVERWRITE`` of partitions.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktier.config import HOT_WINDOW_MONTHS, TierWindow, as_date
from clicktier.schemas import EVENT_COLUMNS, PARTITION_COLUMNS, PROFILE_COLUMNS

EVENT_DDL = ("url STRING, cms_type STRING, cms_id INT, traffic INT, ip STRING, "
             "time TIMESTAMP_NTZ, year SMALLINT, month SMALLINT, day SMALLINT")
TABLE_DDL = {
    "events_hot": (EVENT_DDL, "year, month, day"),
    "events_cold": (EVENT_DDL, "year, month, day"),
    "profiles": ("ip STRING, city STRING, register_day DATE", None),
    "tag_frequent_video": ("ip STRING, year SMALLINT, month SMALLINT, day SMALLINT", "year, month, day"),
    "tag_new_visitors": ("ip STRING, year SMALLINT, month SMALLINT, day SMALLINT", "year, month, day"),
}
VIEWS = ("event_view", "event_external_view")
STORED_EVENT_COLUMNS = EVENT_COLUMNS + PARTITION_COLUMNS
UNFINISHED, FINISHED = "unfinished", "finished"


@contextlib.contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Set a SQL conf for the statements inside the block, then restore it."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def _ts(day: dt.date) -> str:
    return f"TIMESTAMP_NTZ'{day.isoformat()} 00:00:00'"


def partition_before_sql(day: dt.date) -> str:
    return (f"(year < {day.year} OR (year = {day.year} AND month < {day.month}) "
            f"OR (year = {day.year} AND month = {day.month} AND day < {day.day}))")


def event_view_sql(database: str, boundary: dt.date) -> str:
    """The event view at a boundary, with partition bounds that let Spark prune."""
    cols = ", ".join(EVENT_COLUMNS)
    return (
        f"SELECT {cols} FROM {database}.events_hot "
        f"WHERE time >= {_ts(boundary)} AND NOT {partition_before_sql(boundary)} "
        f"UNION ALL "
        f"SELECT {cols} FROM {database}.events_cold "
        f"WHERE time < {_ts(boundary)} AND {partition_before_sql(boundary)} "
        f"AND year = year(time) AND month = month(time) AND day = dayofmonth(time)"
    )


def enriched_view_sql(database: str) -> str:
    return (f"SELECT e.url, e.cms_type, e.cms_id, e.traffic, e.ip, p.city, p.register_day, e.time "
            f"FROM {database}.event_view e JOIN {database}.profiles p ON e.ip = p.ip")


class Warehouse:
    """Handle on one warehouse folder registered under a catalog database."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._state: dict[str, dt.date | None] = {}

    # ---- life cycle -----------------------------------------------------
    @classmethod
    def create(cls, spark: SparkSession, root: str, boundary: dt.date | str,
               database: str | None = None, drop: bool = False, to_fill: bool = False) -> "Warehouse":
        """Create (or keep) the five tables and two views and store the boundary month.

        Existing tables keep their rows unless ``drop`` is set, in which case every
        table is emptied through a static overwrite. With ``to_fill`` the folder must
        not hold a warehouse yet, and it counts as unfinished until ``finish``.
        """
        wh = cls(spark, root, database or f"wh_{uuid.uuid4().hex[:10]}")
        if to_fill:
            if wh._stored_value("filling") or wh._stored_value("boundary"):
                raise ValueError(f"{root} already holds a warehouse; choose a new folder")
            wh._store_value("filling", UNFINISHED)
        else:
            wh._refuse_unfinished()
        wh._register()
        if drop:
            for name in TABLE_DDL:
                wh._empty(name)
        boundary = as_date(boundary)
        if wh._read_state("boundary") is None or drop:
            wh._write_state("boundary", boundary)
        if wh._read_state("hot_start") is None or drop:
            wh._write_state("hot_start", boundary)
        wh.define_views()
        return wh

    @classmethod
    def open(cls, spark: SparkSession, root: str, database: str) -> "Warehouse":
        """Register an existing warehouse folder in this session's catalog."""
        wh = cls(spark, root, database)
        wh._refuse_unfinished()
        wh._register()
        for name, (_, parts) in TABLE_DDL.items():
            if parts:
                try:
                    spark.sql(f"ALTER TABLE {wh.name(name)} RECOVER PARTITIONS")
                except Exception as error:
                    # A table that was never written has no folder yet: nothing to recover.
                    if "does not exist" not in str(error):
                        raise
        wh.define_views()
        return wh

    def finish(self) -> None:
        """Declare a warehouse that was created to be filled complete."""
        self._store_value("filling", FINISHED)

    def _refuse_unfinished(self) -> None:
        if self._stored_value("filling") == UNFINISHED:
            raise RuntimeError(f"{self.root} holds an unfinished warehouse; fill a new folder instead")

    def _register(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_catalog'")
        for name, (columns, parts) in TABLE_DDL.items():
            partitioned = f" PARTITIONED BY ({parts})" if parts else ""
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(name)} ({columns}) USING parquet"
                           f"{partitioned} LOCATION '{self._location(name)}'")

    def _location(self, name: str) -> str:
        """The folder that holds a table: its own, or the one that last replaced it."""
        return f"{self.root}/{self._stored_value(f'{name}_folder') or name}"

    def replace_table(self, name: str, rows: DataFrame) -> None:
        """Replace an unpartitioned table as a whole.

        The rows go to a new folder, and the table moves there only when they are
        complete. A run that fails on the way leaves the table as it was; ``rows``
        may be read from the table itself. The old folder stays until it is cleaned up.
        """
        folder = f"{name}-{uuid.uuid4().hex[:10]}"
        rows.write.parquet(f"{self.root}/{folder}")
        self._store_value(f"{name}_folder", folder)
        self.spark.sql(f"ALTER TABLE {self.name(name)} SET LOCATION '{self.root}/{folder}'")
        self.refresh(name)

    def _empty(self, name: str) -> None:
        columns, parts = TABLE_DDL[name]
        nulls = ", ".join(f"CAST(NULL AS {c.strip().split(' ')[1]}) AS {c.strip().split(' ')[0]}"
                          for c in columns.split(","))
        with session_conf(self.spark, "spark.sql.sources.partitionOverwriteMode", "static"):
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.name(name)} SELECT {nulls} WHERE false")

    # ---- state kept beside the data --------------------------------------
    def _state_path(self, key: str) -> str:
        return f"{self.root}/_state/{key}"

    def _store_value(self, key: str, value: str) -> None:
        row = [(dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f"), value)]
        (self.spark.createDataFrame(row, "written STRING, value STRING").coalesce(1)
         .write.mode("append").json(self._state_path(key)))

    def _write_state(self, key: str, day: dt.date) -> None:
        self._store_value(key, day.isoformat())
        self._state[key] = day

    def _read_state(self, key: str) -> dt.date | None:
        """The latest stored value; read once per handle, then kept with the handle's own writes."""
        if self._state.get(key) is None:
            self._state[key] = self._load_state(key)
        return self._state[key]

    def _stored_value(self, key: str) -> str | None:
        """The latest value stored under a key."""
        from clicktier.sources.tables import read_if_present
        stored = read_if_present(self.spark, self._state_path(key), "written STRING, value STRING", "json")
        return None if stored is None else stored.agg(F.max_by("value", "written")).first()[0]

    def _load_state(self, key: str) -> dt.date | None:
        value = self._stored_value(key)
        return dt.date.fromisoformat(value) if value else None

    def boundary(self) -> dt.date:
        return self._read_state("boundary")

    def hot_window(self) -> TierWindow:
        """The admission window as stored now; another process may have moved it."""
        return TierWindow(self._load_state("hot_start"), HOT_WINDOW_MONTHS)

    def set_boundary(self, boundary: dt.date) -> None:
        """Store the boundary month and redefine the views at it (storing it again is harmless)."""
        if self.boundary() != boundary:
            self._write_state("boundary", boundary)
        self.define_views()

    def set_hot_start(self, start: dt.date) -> None:
        if self.hot_window().start != start:
            self._write_state("hot_start", start)

    def define_views(self) -> None:
        boundary = self.boundary()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name('event_view')} AS "
                       f"{event_view_sql(self.database, boundary)}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name('event_external_view')} AS "
                       f"{enriched_view_sql(self.database)}")

    # ---- access ----------------------------------------------------------
    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.name(name))

    def refresh(self, name: str) -> None:
        self.spark.catalog.refreshTable(self.name(name))

    def describe(self) -> DataFrame:
        """One row per table or view column: name, type, and whether it partitions."""
        rows = []
        for name in list(TABLE_DDL) + list(VIEWS):
            for col in self.spark.catalog.listColumns(self.name(name)):
                rows.append((name, col.name, col.dataType, bool(col.isPartition)))
        return self.spark.createDataFrame(
            rows, "table_name STRING, column_name STRING, data_type STRING, is_partition BOOLEAN")

    # ---- writes ----------------------------------------------------------
    def append_events(self, tier: str, events: DataFrame) -> None:
        """Append events to a tier's day partitions (partition values from the row).

        Rows are rebalanced on the partition columns first: each day is written by
        few tasks (few files), while adaptive execution splits a day too large for
        one task.
        """
        (events.select(*STORED_EVENT_COLUMNS).hint("rebalance", *PARTITION_COLUMNS)
         .write.insertInto(self.name(tier)))
        self.refresh(tier)

    def append_profiles(self, profiles: DataFrame) -> None:
        profiles.select(*PROFILE_COLUMNS).write.insertInto(self.name("profiles"))
        self.refresh("profiles")

    def replace_day(self, table: str, day: dt.date, rows: DataFrame, columns: list[str]) -> None:
        """Replace one day's partition with ``rows`` (also when there are none)."""
        view = f"_replace_{uuid.uuid4().hex[:10]}"
        rows.select(*columns).createOrReplaceTempView(view)
        try:
            with session_conf(self.spark, "spark.sql.sources.partitionOverwriteMode", "static"):
                self.spark.sql(
                    f"INSERT OVERWRITE TABLE {self.name(table)} "
                    f"PARTITION (year={day.year}, month={day.month}, day={day.day}) "
                    f"SELECT {', '.join(columns)} FROM {view}")
        finally:
            self.spark.catalog.dropTempView(view)
        self.refresh(table)

    def replace_days(self, table: str, rows: DataFrame, days: list[dt.date], columns: list[str]) -> None:
        """Replace the partitions of ``days`` with ``rows`` (which carry year, month, day).

        Days present in ``rows`` are replaced in one dynamic overwrite; days with no
        rows are emptied one by one. ``days`` is a calendar range, not data.
        """
        present = {(r[0], r[1], r[2]) for r in rows.select(*PARTITION_COLUMNS).distinct().collect()}
        view = f"_replace_{uuid.uuid4().hex[:10]}"
        rows.select(*columns, *PARTITION_COLUMNS).hint("rebalance", *PARTITION_COLUMNS).createOrReplaceTempView(view)
        try:
            if present:
                with session_conf(self.spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
                    self.spark.sql(f"INSERT OVERWRITE TABLE {self.name(table)} "
                                   f"PARTITION (year, month, day) "
                                   f"SELECT {', '.join(columns)}, year, month, day FROM {view}")
        finally:
            self.spark.catalog.dropTempView(view)
        empty = rows.select(*columns).where(F.lit(False))
        for day in days:
            if (day.year, day.month, day.day) not in present:
                self.replace_day(table, day, empty, columns)
        self.refresh(table)

    def drop_month(self, table: str, month: dt.date) -> None:
        """Delete every partition of one month through a static overwrite with no rows."""
        columns = [c for c in STORED_EVENT_COLUMNS if c not in PARTITION_COLUMNS] + ["day"]
        types = {"url": "STRING", "cms_type": "STRING", "cms_id": "INT", "traffic": "INT",
                 "ip": "STRING", "time": "TIMESTAMP_NTZ", "day": "SMALLINT"}
        nulls = ", ".join(f"CAST(NULL AS {types[c]}) AS {c}" for c in columns)
        with session_conf(self.spark, "spark.sql.sources.partitionOverwriteMode", "static"):
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.name(table)} "
                           f"PARTITION (year={month.year}, month={month.month}, day) "
                           f"SELECT {nulls} WHERE false")
        self.refresh(table)

    def compact_days(self, table: str, days: list[dt.date]) -> None:
        """Rewrite the given day partitions of an event tier into few files each.

        Micro-batches append small files to the days they touch; compaction reads
        those days once (checkpointed to the shared folder, so the overwrite never
        reads the files it replaces) and replaces each day as a whole.
        """
        from clicktier.operators.keys import day_partition_filter
        rows = (self.table(table).where(day_partition_filter(days))
                .select(*STORED_EVENT_COLUMNS).checkpoint(eager=True))
        self.replace_days(table, rows, days, EVENT_COLUMNS)

    # ---- seeding from existing data --------------------------------------
    def load(self, hot: DataFrame | None = None, cold: DataFrame | None = None,
             profiles: DataFrame | None = None) -> "Warehouse":
        """Adopt existing tier data: hot rows get the partition of their time; cold rows
        keep the partition values they were stored under."""
        from clicktier.functions.calendar import partition_values
        if hot is not None:
            self.append_events("events_hot", hot.select(*EVENT_COLUMNS, *partition_values("time")))
        if cold is not None:
            self.append_events("events_cold", cold)
        if profiles is not None:
            self.append_profiles(profiles)
        return self
