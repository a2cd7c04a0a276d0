"""An in-memory fake database that records every write."""

from collections import defaultdict
from dataclasses import dataclass, field

from profilemill.sources.connectors import Connector
from tests.support.data import Rows, make_df, collect_rows


@dataclass
class FakeDatabaseServer:
    """In-memory table store that logs each write to ``calls`` as ``(table, operation, rows)``.

    ``fail_before`` is a fault injection hook called before each write.
    """

    tables: dict[str, Rows] = field(default_factory=lambda: defaultdict(list))
    calls: list[tuple[str, str, Rows]] = field(default_factory=list)

    def connector(self, table: str, rows: Rows = ()) -> "RecordingConnector":
        self.tables[table] += rows
        return RecordingConnector("recording", {"table": table}, self)

    def sent(self, table: str) -> dict[str, Rows]:
        """Return the rows sent to ``table``, grouped by operation."""
        rows_by_operation = defaultdict(list)
        for _, operation, rows in filter(lambda call: call[0] == table, self.calls):
            rows_by_operation[operation] += rows
        return dict(rows_by_operation)

    def fail_before(self, table: str, operation: str) -> None:
        pass


@dataclass(frozen=True)
class RecordingConnector(Connector):
    server: FakeDatabaseServer = None

    @property
    def rows(self) -> Rows:
        return self.server.tables[self.options["table"]]

    def read(self, spark, schema, key=()):
        return make_df(spark, self.rows, schema)

    def scan(self, spark, table_spec):
        return self.read(spark, table_spec.schema)

    def part(self, name):
        return self.server.connector(name)

    def write(self, df):
        self.rows.extend(self._received("write", df))

    def replace(self, df):
        self.rows[:] = self._received("replace", df)

    def upsert(self, df, table_spec):
        new_rows = self._received("upsert", df)
        self._drop(new_rows, table_spec)
        self.rows.extend(new_rows)

    def delete(self, keys_df, table_spec):
        self._drop(self._received("delete", keys_df), table_spec)

    def _received(self, operation, df):
        self.server.fail_before(self.options["table"], operation)
        self.server.calls.append((self.options["table"], operation, collect_rows(df)))
        return self.server.calls[-1][2]

    def _drop(self, rows, table_spec):
        keys = {tuple(row[name] for name in table_spec.key) for row in rows}
        self.rows[:] = [
            row
            for row in self.rows
            if tuple(row[name] for name in table_spec.key) not in keys
        ]
