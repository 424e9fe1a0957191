"""Connections to relational databases, configured through Spark settings.

A connection called ``<name>`` is configured by settings under ``spark.martloom.db.<name>.``:

``url``              the JDBC URL (required)
``maxConnections``   the maximum number of concurrent connections per job (default 10)
``sharedSchema``     the schema of the tables that all tenants share (default ``public``)
``table.<table>``    the physical name of a declared table, if it differs
``column.<column>``  the physical name of a declared column, if it differs
``plainText``        the JSON columns, comma-separated, that this source stores as plain text

Any other setting, such as ``user`` or ``password``, is passed to Spark's JDBC data source.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from martloom.errors import ConfigurationError
from martloom.schema import SHARED_SCHEMA, Field, Json, Table

DATABASE_PREFIX = "db:"
SETTINGS_PREFIX = "spark.martloom.db"

MAX_CONNECTIONS = 10
JDBC_BATCH_SIZE = 10_000


def quote_identifier(identifier: str) -> str:
    """Quote a name as a delimited SQL identifier, escaping any embedded quotes."""
    return '"' + identifier.replace('"', '""') + '"'


def build_partition_predicates(
    key: str, lower_bound: int | None, upper_bound: int | None, num_partitions: int
) -> list[str] | None:
    """Build up to ``num_partitions`` range predicates covering all rows, including null and out-of-range keys."""
    if lower_bound == upper_bound or num_partitions < 2:
        return None
    boundaries = sorted(
        {
            lower_bound + (upper_bound - lower_bound + 1) * i // num_partitions
            for i in range(1, num_partitions)
        }
    )
    range_predicates = [
        f"{key} >= {start} AND {key} < {stop}" for start, stop in pairwise(boundaries)
    ]
    return [
        f"{key} < {boundaries[0]} OR {key} IS NULL",
        *range_predicates,
        f"{key} >= {boundaries[-1]}",
    ]


@dataclass(frozen=True)
class Dialect:
    """SQL syntax, types and behaviour that differ between the supported databases."""

    # Lists every table's columns as (schema, table, column, position).
    columns_query: str
    text_type: str
    json_type: str
    instant_type: str
    # Timestamps are transferred as strings to avoid JVM time zone conversions. These templates
    # parse the UTC string ``{0}`` as a timestamp, and format the timestamp ``{0}`` as a string.
    parsed_instant: str
    printed_instant: str
    # Maximum number of VARCHAR length units that one code point can occupy.
    units_per_code_point: int
    # Whether a large transaction locks the whole table, blocking concurrent transactions.
    locks_tables: bool

    def column_type(self, column: Field) -> str:
        if column.max_length is not None:
            return f"VARCHAR({column.max_length * self.units_per_code_point})"
        if column.json is Json.VALUE:
            return self.json_type
        types = {"string": self.text_type, "timestamp": self.instant_type}
        return types.get(column.type, column.type.upper())


DIALECTS = {
    "postgresql": Dialect(
        columns_query="""
            SELECT table_schema, table_name, column_name, ordinal_position
            FROM information_schema.columns""",
        text_type="TEXT",
        json_type="JSONB",
        instant_type="TIMESTAMP WITH TIME ZONE",
        parsed_instant="CAST({0} || '+00:00' AS TIMESTAMP WITH TIME ZONE)",
        printed_instant="CAST({0} AS VARCHAR(40))",
        units_per_code_point=1,
        locks_tables=False,
    ),
    "derby": Dialect(
        columns_query="""
            SELECT s.schemaname, t.tablename, c.columnname, c.columnnumber
            FROM sys.sysschemas s
            JOIN sys.systables t ON t.schemaid = s.schemaid
            JOIN sys.syscolumns c ON c.referenceid = t.tableid""",
        text_type="CLOB",
        json_type="CLOB",
        instant_type="TIMESTAMP",
        # Derby's plain casts would shift a timestamp that falls in a DST gap of the JVM's time zone.
        parsed_instant="TIMESTAMP(CAST({0} AS VARCHAR(40)))",
        printed_instant="""
            TRIM(CHAR(YEAR({0}))) || '-' || TRIM(CHAR(MONTH({0}))) || '-' || TRIM(CHAR(DAY({0})))
            || ' ' || TRIM(CHAR(HOUR({0}))) || ':' || TRIM(CHAR(MINUTE({0})))
            || SUBSTR(CAST({0} AS VARCHAR(40)), 17)""",
        units_per_code_point=2,
        locks_tables=True,
    ),
}


class Connection:
    """A driver-side JDBC connection for DDL and set-based statements. Never used to transfer table rows."""

    def __init__(self, jdbc_conn) -> None:
        self._jdbc = jdbc_conn

    def execute(self, sql: str, *parameters: str) -> list[str]:
        """Run a statement in the open transaction; return the first column of any result."""
        statement = self._jdbc.prepareStatement(sql)
        try:
            for position, value in enumerate(parameters, start=1):
                statement.setString(position, value)
            values = []
            if statement.execute():
                result_set = statement.getResultSet()
                while result_set.next():
                    values.append(result_set.getString(1))
            return values
        finally:
            statement.close()

    def has_table(self, name: str) -> bool:
        """Return whether the connection's current schema has a table with exactly this name."""
        result_set = self._jdbc.getMetaData().getTables(
            None, self._jdbc.getSchema(), name, None
        )
        try:
            # getTables treats the name as a LIKE pattern, in which an underscore matches any character.
            return any(
                result_set.getString("TABLE_NAME") == name
                for _ in iter(result_set.next, False)
            )
        finally:
            result_set.close()

    def commit(self) -> None:
        self._jdbc.commit()


@dataclass(frozen=True)
class Database:
    """Connection settings and JDBC read/write helpers for one database."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = MAX_CONNECTIONS
    shared_schema: str = SHARED_SCHEMA
    table_names: Mapping[str, str] = field(default_factory=dict)
    column_names: Mapping[str, str] = field(default_factory=dict)
    plain_text: frozenset[str] = frozenset()

    @classmethod
    def configured(cls, spark: SparkSession, name: str) -> Database:
        settings = _take(dict(spark.conf.getAll), f"{SETTINGS_PREFIX}.{name}.")
        if "url" not in settings:
            raise ConfigurationError(
                f"set {SETTINGS_PREFIX}.{name}.url to the database's JDBC URL"
            )
        return cls(
            spark,
            url=settings.pop("url"),
            max_connections=int(settings.pop("maxConnections", MAX_CONNECTIONS)),
            shared_schema=settings.pop("sharedSchema", SHARED_SCHEMA),
            table_names=_take(settings, "table."),
            column_names=_take(settings, "column."),
            plain_text=frozenset(
                settings.pop("plainText", "").replace(",", " ").split()
            ),
            options=settings,
        )

    @property
    def product(self) -> str:
        return self.url.removeprefix("jdbc:").partition(":")[0]

    @property
    def dialect(self) -> Dialect:
        if self.product not in DIALECTS:
            raise ConfigurationError(
                f"{self.product} is not one of {', '.join(DIALECTS)}"
            )
        return DIALECTS[self.product]

    def table_name(self, table: Table) -> str:
        return self.table_names.get(table.name, table.name)

    def column_name(self, name: str) -> str:
        return self.column_names.get(name, name)

    def selected(self, column: Field) -> str:
        """Build the SELECT expression for a column, aliased to its declared name."""
        expr = quote_identifier(self.column_name(column.name))
        expr = (
            self.dialect.printed_instant.format(expr)
            if column.type == "timestamp"
            else expr
        )
        return f"{expr} AS {quote_identifier(column.name)}"

    def query(self, sql: str, predicates: list[str] | None = None) -> DataFrame:
        """Read a query's result into a single partition, or into one partition for each of ``predicates``."""
        options = {"fetchsize": str(JDBC_BATCH_SIZE), **self.options}
        return self.spark.read.jdbc(
            self.url, f"({sql}) q", predicates=predicates, properties=options
        )

    def write(self, df: DataFrame, table: str, column_types: str) -> None:
        """Create or overwrite a table from a DataFrame, with one connection and transaction per partition."""
        # The Spark driver holds a connection of its own while the tasks write.
        num_partitions = max(self.max_connections - 1, 1)
        options = {
            "batchsize": str(JDBC_BATCH_SIZE),
            **self.options,
            "numPartitions": str(num_partitions),
        }
        # Unlike coalesce, repartition keeps the upstream stage at full parallelism.
        writer = df.repartition(num_partitions).write.option(
            "createTableColumnTypes", column_types
        )
        writer.jdbc(self.url, table, mode="overwrite", properties=options)

    @contextmanager
    def connect(self) -> Iterator[Connection]:
        """Yield a connection, committing its transaction on success and rolling it back on error."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        jdbc_conn = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            jdbc_conn.setAutoCommit(False)
            yield Connection(jdbc_conn)
            jdbc_conn.commit()
        except BaseException:
            if not jdbc_conn.isClosed():
                jdbc_conn.rollback()
            raise
        finally:
            jdbc_conn.close()


def _take(settings: dict[str, str], prefix: str) -> dict[str, str]:
    """Pop the settings whose keys start with ``prefix`` and return them with the prefix stripped."""
    keys = [key for key in settings if key.startswith(prefix)]
    return {key.removeprefix(prefix): settings.pop(key) for key in keys}
