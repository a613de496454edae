"""Where each layer of an entity lives under one root folder.

::

    <root>/landing/<entity>/batch_NN/        landed files
    <root>/bronze/<entity>/                  raw table (streaming file sink)
    <root>/_state/bronze/<entity>/checkpoint bronze stream progress
    <root>/_state/bronze/<entity>/schema     stored landing schema
    <root>/_state/bronze/<entity>/corrections bronze rows taken back
    <root>/silver/g<N>/<entity>/             refined table, commit log in _commits
    <root>/_state/silver/g<N>/<entity>/      silver stream progress
    <root>/gold/g<N>/<table>/                aggregate snapshots, progress in _log

Silver and gold live in a *generation* ``N``.  A full rebuild starts a new
generation with fresh data and progress folders and switches readers to it
only once it is complete, so nothing is deleted and a rebuild that stops
halfway leaves the previous generation in service.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from strata.sources.paths import path_exists

_GENERATION_SCHEMA = StructType(
    [
        StructField("generation", IntegerType(), False),
        StructField("state", StringType(), False),
    ]
)


@dataclass(frozen=True)
class Lake:
    root: str

    def landing(self, entity: str) -> str:
        return f"{self.root}/landing/{entity}"

    def bronze(self, entity: str) -> str:
        return f"{self.root}/bronze/{entity}"

    def bronze_checkpoint(self, entity: str) -> str:
        return f"{self.root}/_state/bronze/{entity}/checkpoint"

    def schema_store(self, entity: str) -> str:
        return f"{self.root}/_state/bronze/{entity}/schema"

    def bronze_corrections(self, entity: str) -> str:
        return f"{self.root}/_state/bronze/{entity}/corrections"

    def silver(self, entity: str, generation: int = 0) -> str:
        return f"{self.root}/silver/g{generation}/{entity}"

    def silver_checkpoint(self, entity: str, generation: int = 0) -> str:
        return f"{self.root}/_state/silver/g{generation}/{entity}"

    def gold(self, table: str, generation: int = 0) -> str:
        return f"{self.root}/gold/g{generation}/{table}"

    def stream_state(self, name: str) -> str:
        return f"{self.root}/_state/streams/{name}"

    def output(self, name: str) -> str:
        return f"{self.root}/out/{name}"

    def _generations(self, entity: str) -> str:
        return f"{self.root}/_state/generations/{entity}"

    def generations(self, spark: SparkSession, entity: str) -> list[tuple[int, str]]:
        path = self._generations(entity)
        if not path_exists(spark, path):
            return []
        rows = spark.read.schema(_GENERATION_SCHEMA).parquet(path).collect()
        return sorted((r["generation"], r["state"]) for r in rows)

    def active_generation(self, spark: SparkSession, entity: str) -> int:
        """The newest complete generation of silver and gold (0 by default)."""
        done = [g for g, state in self.generations(spark, entity) if state == "active"]
        return max(done) if done else 0

    def record_generation(self, spark: SparkSession, entity: str, generation: int, state: str) -> None:
        (
            spark.createDataFrame([(generation, state)], _GENERATION_SCHEMA)
            .withColumn("recorded_at", F.current_timestamp())
            .coalesce(1)
            .write.mode("append")
            .parquet(self._generations(entity))
        )
