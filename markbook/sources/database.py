"""Read and write NAV history in a relational database through Spark's JDBC source."""

from collections.abc import Iterable, Mapping, Sequence
from contextlib import closing
from datetime import date
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64
from pyspark.sql.types import StructType

from markbook.schemas import NAV_HISTORY_SCHEMA, PORTFOLIO_KEY, PORTFOLIO_DAY_KEY
from markbook.sources.folders import Folder
from markbook.sources.scratch import checkpoint, is_local
from markbook.sources.tables import RowFilter

JDBC_CONF_PREFIX = "spark.markbook.jdbc."

# Column mapping for the legacy layout, which has one table per portfolio, named <investor>_<portfolio>.
PORTFOLIO_TABLE_COLUMNS = {
    "AsOf": "as_of",
    "NAVperShare": "nav_per_share",
    "DailyNAVChange": "daily_change",
    "DailyNAVChangePercent": "daily_change_pct",
}


class NavDatabase:
    """A single NAV table for all portfolios. `options` are Spark JDBC options such as `url` and `user`.

    Each row has a `digest`, a 62-bit hash of its ids. It partitions reads evenly across any number of
    `connections`, and distinguishes ids that the database collation treats as equal, such as those that
    differ only in case or trailing spaces.
    """

    max_id_bytes = 4000

    def __init__(
        self,
        spark: SparkSession,
        options: Mapping[str, str],
        table: str = "nav_history",
        connections: int = 8,
    ):
        self.spark = spark
        self.options = {"batchsize": "10000", "fetchsize": "10000", **options}
        self.table = _validate_table_name(table)
        self.connections = connections

    def history(self) -> DataFrame:
        """Read the stored NAV history, with predicate pushdown and column pruning."""
        return _cast_to_nav_history(self._load_in_slices(self.table))

    def start_from(self, history: DataFrame) -> "NavDatabase":
        """Overwrite the table with `history`. An existing table is truncated, which preserves its definition."""
        self.ledger().clear()
        self._fill(
            self.table,
            _cast_to_nav_history(history).selectExpr(
                "*", "bigint(null) as seq", "'' as origin"
            ),
        )
        return self

    def read_months(
        self, months: Sequence[date], row_filter: RowFilter | None = None
    ) -> DataFrame:
        """Read `months` and any months between them in the same year, pushing the date filter down to the database."""
        self._write(
            self.table,
            _create_empty_df(
                self.spark, f"{NAV_HISTORY_SCHEMA}, seq bigint, origin string"
            ),
            "append",
        )
        # One date range per year keeps the predicate short enough for any database.
        months_by_year = (
            list(group)
            for _, group in groupby(sorted(months), key=lambda month: month.year)
        )
        predicates = (
            f"as_of between date'{group[0]}' and last_day(date'{group[-1]}')"
            for group in months_by_year
        )
        df = _cast_to_nav_history(
            self._load_in_slices(self.table).filter(
                " or ".join(["false", *predicates])
            ),
            "seq",
            "origin",
        )
        return row_filter(df) if row_filter else df

    def upsert(self, df: DataFrame) -> None:
        """Upsert `df`, which must have one row per key.

        Spark can only insert, so the executors write to a staging table that is then merged in one transaction.
        """
        staging_table = f"{self.table}_staging"
        df = _cast_to_nav_history(df, "seq", "origin")
        self._write(self.table, df.limit(0), "append")
        self._fill(staging_table, df)
        for table in (self.table, staging_table):
            self._index_key(table, "digest", "as_of")
        columns = ", ".join(map(self._quoted, [*df.columns, "digest"]))
        key_cols = map(self._quoted, ["digest", *PORTFOLIO_DAY_KEY])
        merge_condition = " and ".join(
            f"{staging_table}.{name} = {self.table}.{name}" for name in key_cols
        )
        self._execute(
            f"delete from {self.table} where exists (select 1 from {staging_table} where {merge_condition})",
            f"insert into {self.table} ({columns}) select {columns} from {staging_table}",
        )

    def ledger(self) -> "_DatabaseLedger":
        return _DatabaseLedger(self)

    def read_portfolio_tables(
        self, portfolio_keys: Iterable[tuple[str, str]]
    ) -> DataFrame:
        """Union the legacy tables of the given portfolios, tagging each row with its portfolio key."""
        return reduce(
            DataFrame.unionByName,
            (self._portfolio_table(*key) for key in portfolio_keys),
        )

    def _portfolio_table(self, investor_id: str, portfolio_id: str) -> DataFrame:
        df = self._load(
            _validate_table_name(f"{investor_id}_{portfolio_id}")
        ).withColumnsRenamed(PORTFOLIO_TABLE_COLUMNS)
        key_cols = {"investor_id": lit(investor_id), "portfolio_id": lit(portfolio_id)}
        return _cast_to_nav_history(df.withColumns(key_cols))

    def _load(self, table: str, **options: str | int) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(**self.options)
            .load(dbtable=table, **options)
        )

    def _load_in_slices(self, table: str) -> DataFrame:
        partition_options = {
            "lowerBound": 0,
            "upperBound": 2**62,
            "numPartitions": self.connections,
        }
        return self._load(table, partitionColumn="digest", **partition_options)

    def _fill(self, table: str, df: DataFrame, max_attempts: int = 3) -> None:
        """Overwrite a table and verify its row count, since a task retried after committing inserts duplicates."""
        df = checkpoint(df.repartition(self.connections, *PORTFOLIO_KEY))
        for _ in range(max_attempts):
            self._write(table, df, "overwrite")
            if (
                self._load(
                    f"(select count(*) as written from {table}) counted"
                ).first()[0]
                == df.count()
            ):
                return
        raise OSError(
            f"{table} doesn't hold the rows that were written: is another job writing there?"
        )

    def _write(self, table: str, df: DataFrame, mode: str) -> None:
        digest = shiftrightunsigned(xxhash64(*PORTFOLIO_KEY), 2)
        column_types = ", ".join(
            f"{name} varchar({self.max_id_bytes})"
            for name in [*PORTFOLIO_KEY, "origin"]
        )
        writer = df.withColumn("digest", digest).write.format("jdbc").mode(mode)
        writer.options(truncate=True, createTableColumnTypes=column_types).options(
            **self.options
        ).save(dbtable=table)

    def _index_key(self, table: str, *columns: str) -> None:
        """Create the key index if it is missing. Without it, a merge may compare every pair of rows."""
        index_name = f"{table}_key"
        existing_indexes = set()
        with closing(_connect(self.spark, self.options)) as connection:
            for table_name in {table, table.upper(), table.lower()}:
                indexes = connection.getMetaData().getIndexInfo(
                    connection.getCatalog(), None, table_name, False, True
                )
                while indexes.next():
                    existing_indexes.add(str(indexes.getString("INDEX_NAME")).lower())
        if index_name.lower() not in existing_indexes:
            self._execute(
                f"create index {index_name} on {table} ({', '.join(map(self._quoted, columns))})"
            )

    def _quoted(self, column: str) -> str:
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        )
        return dialect.quoteIdentifier(column)

    def _execute(self, *statements: str) -> None:
        """Run the statements in a single transaction."""
        with closing(_connect(self.spark, self.options)) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()


class _DatabaseLedger:
    """Tracks merged messages in a table alongside the NAV table. Duplicate entries are harmless."""

    def __init__(self, database: NavDatabase):
        self.database = database
        self.table = f"{database.table}_merged"
        self.empty = _create_empty_df(database.spark, "seq bigint, digest bigint")
        self._write(self.empty, "append")
        database._index_key(self.table, "seq")

    def add(self, messages: DataFrame, min_seq: int, max_seq: int, batch: str) -> None:
        self._write(messages.select(*self.empty.columns), "append")

    def between(self, min_seq: int, max_seq: int) -> DataFrame:
        options = {
            "lowerBound": min_seq,
            "upperBound": max_seq,
            "numPartitions": self.database.connections,
        }
        return self.database._load(self.table, partitionColumn="seq", **options).filter(
            col("seq").between(min_seq, max_seq)
        )

    def highest(self) -> int | None:
        query = f"(select max({self.database._quoted('seq')}) as highest from {self.table}) merged"
        return self.database._load(query).first()[0]

    def clear(self) -> None:
        self._write(self.empty, "overwrite")

    def _write(self, df: DataFrame, mode: str) -> None:
        options = {
            "truncate": True,
            "numPartitions": self.database.connections,
            **self.database.options,
        }
        df.write.format("jdbc").mode(mode).options(**options).save(dbtable=self.table)


def get_jdbc_options(spark: SparkSession) -> dict[str, str]:
    """Return the JDBC options set in the session config as `spark.markbook.jdbc.<option>`."""
    conf = spark.conf.getAll.items()
    return {
        name.removeprefix(JDBC_CONF_PREFIX): value
        for name, value in conf
        if name.startswith(JDBC_CONF_PREFIX)
    }


def open_embedded_database(spark: SparkSession, folder: str) -> dict[str, str]:
    """Open an embedded Derby database in `folder` and return its JDBC options. Requires a local session."""
    if not is_local(spark):
        raise ValueError(
            f"only one process can open an embedded database: set {JDBC_CONF_PREFIX}url"
        )
    Folder(spark, folder).create()
    path = folder.removeprefix("file:")
    options = {"url": f"jdbc:derby:{path}/nav;create=true"}
    # Derby reads these when it opens a database. Table locking is faster than writers contending for pages.
    derby_settings = {
        "derby.stream.error.file": f"{path}/derby.log",
        "derby.storage.logBufferSize": "1000000",
        "derby.storage.rowLocking": "false",
        "derby.locks.waitTimeout": "3600",
    }
    system_properties = spark._jvm.java.lang.System.getProperties()
    added_keys = [
        name
        for name, value in derby_settings.items()
        if system_properties.putIfAbsent(name, value) is None
    ]
    try:
        _connect(spark, options).close()
    finally:
        for name in added_keys:
            system_properties.remove(name)
    return options


def _connect(spark: SparkSession, options: Mapping[str, str]):
    """Open a JDBC connection through Spark's connection factory, so it resolves the same drivers as Spark."""
    jvm_sql = spark._jvm.org.apache.spark.sql
    scala_options = spark._jvm.PythonUtils.toScalaMap({"dbtable": "none", **options})
    jdbc_options = jvm_sql.execution.datasources.jdbc.JDBCOptions(scala_options)
    return (
        jvm_sql.jdbc.JdbcDialects.get(options["url"])
        .createConnectionFactory(jdbc_options)
        .apply(-1)
    )


def _validate_table_name(table: str) -> str:
    if not (table.isascii() and table.isidentifier()):
        raise ValueError(f"{table!r} is not a plain table name")
    return table


def _create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema).limit(0)


def _cast_to_nav_history(df: DataFrame, *extra_cols: str) -> DataFrame:
    schema = StructType.fromDDL(NAV_HISTORY_SCHEMA)
    cast_cols = (
        col(field.name).cast(field.dataType).alias(field.name, metadata={})
        for field in schema
    )
    return df.select(*cast_cols, *extra_cols)
