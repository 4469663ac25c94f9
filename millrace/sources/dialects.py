"""What differs between databases: quoting, column types and statements that update or insert rows."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql.types import DataType, DecimalType, StringType

MAX_VARCHAR = 32672


@dataclass(frozen=True)
class Dialect:
    """Databases that know the standard's MERGE, such as Derby, Oracle, Db2 and SQL Server.

    ``types`` maps Spark's names of types to column types.  ``text`` is the type of text
    columns, ``long_text`` that of longer texts and of all texts in staging tables, and ``key_text`` that of texts in a key.
    """

    name: str = "standard"
    mark: str = '"'
    text: str = f"VARCHAR({MAX_VARCHAR})"
    long_text: str = "CLOB"
    key_text: str = f"VARCHAR({MAX_VARCHAR})"
    types: dict[str, str] = field(default_factory=lambda: {
        "bigint": "BIGINT", "int": "INTEGER", "smallint": "SMALLINT", "tinyint": "SMALLINT", "double": "DOUBLE",
        "float": "REAL", "boolean": "BOOLEAN", "date": "DATE", "timestamp_ntz": "TIMESTAMP", "timestamp": "TIMESTAMP",
    })

    def quote(self, name: str) -> str:
        return self.mark + name.replace(self.mark, self.mark * 2) + self.mark

    def column_type(self, dtype: DataType, key: bool = False, long: bool = False) -> str:
        if isinstance(dtype, StringType):
            return self.key_text if key else self.long_text if long else self.text
        if isinstance(dtype, DecimalType):
            return f"DECIMAL({dtype.precision},{dtype.scale})"
        if dtype.simpleString() not in self.types:
            raise TypeError(f"no column type for {dtype}")
        return self.types[dtype.simpleString()]

    def create(self, table: str, types: dict[str, str], keys: Iterable[str] = ()) -> str:
        columns = [f"{self.quote(name)} {kind}" for name, kind in types.items()]
        if keys := ", ".join(map(self.quote, keys)):
            columns.append(f"PRIMARY KEY ({keys})")
        return f"CREATE TABLE {table} ({', '.join(columns)})"

    def value(self, name: str, kind: str) -> str:
        """A staged column as a value of the target's type."""
        return f"CAST(s.{self.quote(name)} AS {kind})"

    def insert(self, table: str, staged: str, types: dict[str, str]) -> str:
        columns = ", ".join(map(self.quote, types))
        return f"INSERT INTO {table} ({columns}) SELECT {', '.join(self.value(*t) for t in types.items())} FROM {staged} s"

    def same_key(self, keys: list[str]) -> str:
        return " AND ".join(f"t.{self.quote(k)} = s.{self.quote(k)}" for k in keys)

    def upsert(self, table: str, staged: str, types: dict[str, str], keys: list[str], insert_new: bool = True) -> str:
        """Update the rows whose keys are staged and, if ``insert_new``, add those with new keys."""
        sets = ", ".join(f"{self.quote(c)} = {self.value(c, kind)}" for c, kind in types.items() if c not in keys)
        sql = f"MERGE INTO {table} t USING {staged} s ON {self.same_key(keys)}"
        sql += f" WHEN MATCHED THEN UPDATE SET {sets}" if sets else ""
        if insert_new:
            columns, values = ", ".join(map(self.quote, types)), ", ".join(self.value(*t) for t in types.items())
            sql += f" WHEN NOT MATCHED THEN INSERT ({columns}) VALUES ({values})"
        return sql


@dataclass(frozen=True)
class PostgreSQL(Dialect):
    name: str = "postgresql"
    text: str = "TEXT"
    long_text: str = "TEXT"
    key_text: str = "TEXT"
    types: dict[str, str] = field(default_factory=lambda: Dialect().types | {"double": "DOUBLE PRECISION"})

    def upsert(self, table, staged, types, keys, insert_new=True):
        others = [c for c in types if c not in keys]
        if insert_new:
            sets = ", ".join(f"{self.quote(c)} = EXCLUDED.{self.quote(c)}" for c in others)
            action = f"UPDATE SET {sets}" if sets else "NOTHING"
            return f"{self.insert(table, staged, types)} ON CONFLICT ({', '.join(map(self.quote, keys))}) DO {action}"
        sets = ", ".join(f"{self.quote(c)} = {self.value(c, types[c])}" for c in others)
        return f"UPDATE {table} t SET {sets} FROM {staged} s WHERE {self.same_key(keys)}"


@dataclass(frozen=True)
class MySQL(Dialect):
    """MySQL and MariaDB.  A text in a key may have 255 characters, as longer ones don't fit an index."""

    name: str = "mysql"
    mark: str = "`"
    text: str = "LONGTEXT"
    long_text: str = "LONGTEXT"
    key_text: str = "VARCHAR(255)"
    types: dict[str, str] = field(default_factory=lambda: Dialect().types | {
        "float": "FLOAT", "timestamp_ntz": "DATETIME(6)", "timestamp": "DATETIME(6)",
    })

    def value(self, name, kind):
        return f"s.{self.quote(name)}"  # its CAST knows other types than its columns; assignment converts

    def upsert(self, table, staged, types, keys, insert_new=True):
        others = [c for c in types if c not in keys]
        if insert_new:
            sets = ", ".join(f"{table}.{self.quote(c)} = s.{self.quote(c)}" for c in others or keys)
            return f"{self.insert(table, staged, types)} ON DUPLICATE KEY UPDATE {sets}"
        sets = ", ".join(f"t.{self.quote(c)} = s.{self.quote(c)}" for c in others)
        return f"UPDATE {table} t JOIN {staged} s ON {self.same_key(keys)} SET {sets}"


STANDARD, POSTGRESQL, MYSQL = Dialect(), PostgreSQL(), MySQL()


def dialect_of(url: str) -> Dialect:
    """The dialect of the database that a JDBC URL names."""
    kind = url.split(":")[1].lower() if url.count(":") > 1 else ""
    return {"postgresql": POSTGRESQL, "mysql": MYSQL, "mariadb": MYSQL}.get(kind, STANDARD)
