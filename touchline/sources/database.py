"""Parallel JDBC reads and writes for relational database tables."""

import hashlib
import math
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, signum, when

from touchline.functions.numbers import finite_or_null
from touchline.session import is_local_mode

SETTINGS_PREFIX = "spark.touchline.jdbc."

_MAX_LOAD_ATTEMPTS = 3
_TABLE_NAME_PATTERN = re.compile(r"([A-Za-z]\w*\.)?([A-Za-z]\w*)", re.ASCII)
_BEYOND = "__beyond"


@dataclass(frozen=True)
class TableNames:
    """Output table naming: a target ``schema`` and optional ``names`` that override the default table names.

    An override may specify its own schema, as in ``reports.players``.
    """

    schema: str | None = None
    names: Mapping[str, str] = field(default_factory=dict)

    def resolve(self, default_names: Sequence[str]) -> dict[str, str]:
        """Map each default table name to its qualified name, applying any overrides."""
        if unknown := set(self.names) - set(default_names):
            raise ValueError(
                f"the tables are {list(default_names)}, not {sorted(unknown)}"
            )
        target_names = (self.names.get(name, name) for name in default_names)
        qualified_names = [
            f"{self.schema}.{name}" if self.schema and "." not in name else name
            for name in target_names
        ]
        if len({name.lower() for name in qualified_names}) < len(
            qualified_names
        ) or not all(map(_TABLE_NAME_PATTERN.fullmatch, qualified_names)):
            raise ValueError(
                f"tables need plain and different names, not {qualified_names}"
            )
        return dict(zip(default_names, qualified_names))


@dataclass(frozen=True)
class Database:
    """A database client configured with Spark JDBC ``options`` such as ``url``, ``user`` and ``password``.

    At most ``connections`` tasks connect concurrently. Derby supports only finite numbers, so a column
    with non-finite values is stored there with a marker column, ``<name>__beyond``, holding 1 or -1
    for infinities and 0 for NaN. :meth:`read_table` restores the original values.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    connections: int = 8

    @classmethod
    @contextmanager
    def of_session(cls, spark: SparkSession) -> Iterator["Database"]:
        """Yield the database configured by the session's ``spark.touchline.jdbc.*`` settings.

        Falls back to a new in-memory Derby database that is dropped on exit. The fallback is visible
        only to the driver process, so it suits local testing but cannot be used on a cluster.
        """
        settings = spark.conf.getAll.items()
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in settings
            if name.startswith(SETTINGS_PREFIX)
        }
        connections = int(options.pop("numPartitions", cls.connections))
        if options:
            yield cls(spark, options, connections)
            return
        if not is_local_mode(spark):
            raise ValueError(
                f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
            )
        url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
        try:
            yield cls(spark, {"url": f"{url};create=true"}, connections)
        finally:
            # Derby raises an exception even when the drop succeeds.
            with suppress(Py4JJavaError):
                cls(spark, {"url": f"{url};drop=true"})._connect()

    def replace_table(self, name: str, df: DataFrame) -> None:
        """Load a staging table and swap it with the target in one transaction. On failure the target is unchanged.

        A task retried after losing its executor just after commit inserts duplicate rows, so the staging
        row count is validated and the load is retried on a mismatch. ``df`` is evaluated at least twice.
        """
        if not (name_match := _TABLE_NAME_PATTERN.fullmatch(name)):
            raise ValueError(f"not a plain table name: {name}")
        staging_table, (encoded_df, expected_count) = (
            f"{name_match[1] or ''}load_{uuid.uuid4().hex}",
            self._storable(df),
        )
        writer = (
            encoded_df.write.format("jdbc").options(**self.options).mode("overwrite")
        )
        try:
            for _ in range(_MAX_LOAD_ATTEMPTS):
                writer.options(
                    dbtable=staging_table, numPartitions=self.connections
                ).save()
                if self._count(staging_table) == expected_count:
                    rename_clause = (
                        f"RENAME TABLE {staging_table}"
                        if self._is_derby
                        else f"ALTER TABLE {staging_table} RENAME"
                    )
                    self._transact(
                        *self._dropping(name), f"{rename_clause} TO {name_match[2]}"
                    )
                    return
            raise RuntimeError(
                f"{name} did not get its {expected_count} rows in {_MAX_LOAD_ATTEMPTS} loads"
            )
        except Exception:
            with suppress(Py4JJavaError):
                self._transact(*self._dropping(staging_table))
            raise

    def read_table(self, name: str, partition_column: str | None = None) -> DataFrame:
        """Read a table, range-partitioned on the integer ``partition_column`` if one is given."""
        reader = self._reader().option("dbtable", name)
        if partition_column:
            bounds_query = f'SELECT MIN("{partition_column}") AS lowest, MAX("{partition_column}") AS highest FROM {name}'
            lower_bound, upper_bound = self._first_row(bounds_query)
            if lower_bound is not None:
                reader.options(
                    partitionColumn=partition_column,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                    numPartitions=self.connections,
                )
        df = reader.load()
        marker_columns = {
            name.removesuffix(_BEYOND): name
            for name in df.columns
            if name.endswith(_BEYOND)
        }
        restored_columns = {
            name: coalesce(col(marker) * math.inf, name)
            for name, marker in marker_columns.items()
        }
        return df.withColumns(restored_columns).drop(*marker_columns.values())

    def query(
        self, sql: str, columns: Sequence[str], partition_column: str | None = None
    ) -> DataFrame:
        """Push a query down to the database and rename the result columns to ``columns``."""
        return self.read_table(f"({sql}) answer", partition_column).toDF(*columns)

    @property
    def identity(self) -> str:
        """A hash of the JDBC URL that identifies the database without exposing embedded credentials."""
        return hashlib.sha256(self.options["url"].encode()).hexdigest()[:16]

    @property
    def _is_derby(self) -> bool:
        return self.options["url"].startswith("jdbc:derby:")

    def _first_row(self, sql: str) -> Row:
        return self._reader().option("query", sql).load().first()

    def _reader(self) -> DataFrameReader:
        # Disable predicate pushdown for Derby, which stores strings as CLOBs and cannot compare them.
        defaults = {
            "preferTimestampNTZ": True,
            "fetchsize": 10_000,
            "pushDownPredicate": not self._is_derby,
        }
        return (
            self.spark.read.format("jdbc").options(**defaults).options(**self.options)
        )

    def _storable(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Encode non-finite doubles if the database is Derby, and return the DataFrame with its row count."""
        double_columns = [
            name for name, dtype in df.dtypes if dtype == "double" and self._is_derby
        ]
        markers = {
            name: when(
                finite_or_null(col(name)).isNull(), signum(nanvl(name, lit(0.0)))
            )
            for name in double_columns
        }
        row_count, *non_finite_counts = df.agg(
            F.count("*"), *map(F.count, markers.values())
        ).first()
        for name in (
            name for name, count in zip(double_columns, non_finite_counts) if count
        ):
            df = df.withColumns(
                {
                    name: finite_or_null(col(name)),
                    f"{name}{_BEYOND}": markers[name].cast("int"),
                }
            )
        return df, row_count

    def _connect(self) -> JavaObject:
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, str(value))
        return self.spark._jvm.java.sql.DriverManager.getConnection(
            self.options["url"], properties
        )

    def _count(self, from_clause: str) -> int:
        with closing(self._connect()) as connection:
            result_set = connection.createStatement().executeQuery(
                f"SELECT COUNT(*) FROM {from_clause}"
            )
            result_set.next()
            return result_set.getLong(1)

    def _dropping(self, table: str) -> list[str]:
        """Return a list with the DROP TABLE statement, or an empty list if the table does not exist."""
        try:
            self._count(f"{table} WHERE 1 = 0")
        except Py4JJavaError:
            return []
        return [f"DROP TABLE {table}"]

    def _transact(self, *statements: str) -> None:
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except Py4JJavaError:
                connection.rollback()
                raise
