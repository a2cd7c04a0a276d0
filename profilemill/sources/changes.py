"""Row-level inserts, updates and deletes for a store, identified by key."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from profilemill.operators.frames import union_with_label
from profilemill.schemas import STRING, StoreSpec, build_struct

DELETED, UPDATED, INSERTED = KINDS = ("deleted", "updated", "inserted")


@dataclass(frozen=True)
class ChangeSet:
    """Row-level changes to a store, with at most one ``change`` per key.

    Updated and inserted rows carry all columns. Deleted rows carry only the key, so a change set does not retain the
    data it erases. Applying a change set is idempotent.
    """

    shape: StoreSpec
    rows: DataFrame

    @classmethod
    def of(
        cls,
        spec: StoreSpec,
        deleted: DataFrame | None = None,
        updated: DataFrame | None = None,
        inserted: DataFrame | None = None,
    ) -> "ChangeSet":
        tombstone_columns = [
            (
                col(field.name)
                if field.name in spec.key
                else lit(None).cast(field.dataType).alias(field.name)
            )
            for field in spec.schema
        ]
        changes_by_kind = {
            kind: df.select(tombstone_columns if kind == DELETED else spec.schema.names)
            for kind, df in zip(KINDS, (deleted, updated, inserted))
            if df is not None
        }
        return cls(spec, union_with_label(changes_by_kind, "change"))

    @classmethod
    def load(cls, spark: SparkSession, spec: StoreSpec, path: str) -> "ChangeSet":
        return cls(
            spec,
            spark.read.schema(build_struct(spec.schema, change=STRING)).parquet(path),
        )

    def save(self, path: str) -> "ChangeSet":
        """Write the changes to a new folder and reload them. Required if they derive from the store they modify."""
        self.rows.write.partitionBy("change").parquet(path)
        return ChangeSet.load(self.rows.sparkSession, self.shape, path)

    @property
    def deleted_keys(self) -> DataFrame:
        return self.rows.where(col("change") == DELETED).select(*self.shape.key)

    @property
    def written_rows(self) -> DataFrame:
        return self.rows.where(col("change") != DELETED).select(self.shape.schema.names)

    def counts(self) -> dict[str, int]:
        return (
            self.rows.agg(
                *(count_if(col("change") == kind).alias(kind) for kind in KINDS)
            )
            .first()
            .asDict()
        )
