"""The landing → bronze → silver → gold job and its maintenance runs.

Stages share data only through tables under one :class:`~strata.sources.Lake`
root.  ``run_job`` runs bronze, silver and gold in that order and stops at the
first failure, leaving later layers untouched.  ``full_rebuild`` reloads
silver and gold from bronze into a fresh generation.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.operators.incremental import Aggregate, GoldTable, RefreshResult, refresh
from strata.plans import gold as gold_plans
from strata.session import prepare
from strata.sources.lake import Lake
from strata.sources.schema_store import stored_schema
from strata.streaming.bronze import bronze_schema, ingest, read_bronze
from strata.streaming.corrections import corrections
from strata.streaming.silver import read_silver, refine_to_silver

# The time column silver partitions each entity by (month folders), if any.
TIME_COLUMNS = {
    "bookings": "created_at",
    "booking_updates": "updated_at",
    "payments": "paid_at",
    "reviews": "created_at",
}

# Gold tables maintained per entity: name -> aggregate definition.
GOLD_TABLES: dict[str, dict[str, Aggregate]] = {
    "bookings": {"bookings_monthly": gold_plans.MONTHLY},
}

ENTITIES = (
    "bookings",
    "booking_updates",
    "payments",
    "reviews",
    "users",
    "hosts",
    "listings",
    "destinations",
)


class StageFailed(RuntimeError):
    """A job stage failed; later stages did not run."""

    def __init__(self, stage: str, cause: BaseException):
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage


def bronze(
    spark: SparkSession,
    lake: Lake,
    entity: str,
    fmt: str = "json",
    max_files_per_trigger: int | None = None,
    rescue: bool = False,
) -> StructType:
    """Ingest newly landed files of ``entity`` into its bronze table."""
    return ingest(
        spark,
        lake.landing(entity),
        lake.bronze(entity),
        lake.bronze_checkpoint(entity),
        lake.schema_store(entity),
        fmt,
        max_files_per_trigger=max_files_per_trigger,
        rescue=rescue,
    )


def read_bronze_table(spark: SparkSession, lake: Lake, entity: str) -> DataFrame:
    return read_bronze(spark, lake.bronze(entity), lake.schema_store(entity), lake.bronze_corrections(entity))


def silver(
    spark: SparkSession,
    lake: Lake,
    entity: str,
    generation: int | None = None,
    strict_dates: bool = False,
    after_write: Callable[[int], None] | None = None,
    max_files_per_trigger: int | None = None,
) -> int | None:
    """Refine bronze rows of ``entity`` not yet in silver; returns the newest commit."""
    gen = lake.active_generation(spark, entity) if generation is None else generation
    landed = stored_schema(spark, lake.schema_store(entity))
    if landed is None:
        raise FileNotFoundError(f"bronze {entity} has no stored schema; run bronze first")
    return refine_to_silver(
        spark,
        lake.bronze(entity),
        bronze_schema(landed),
        lake.silver(entity, gen),
        lake.silver_checkpoint(entity, gen),
        time_column=TIME_COLUMNS.get(entity),
        strict_dates=strict_dates,
        after_write=after_write,
        max_files_per_trigger=max_files_per_trigger,
        taken_back=corrections(spark, lake.bronze_corrections(entity)),
    )


def read_silver_table(spark: SparkSession, lake: Lake, entity: str, generation: int | None = None) -> DataFrame:
    gen = lake.active_generation(spark, entity) if generation is None else generation
    return read_silver(spark, lake.silver(entity, gen))


def gold_table(lake: Lake, entity: str, name: str, generation: int = 0, spec: Aggregate | None = None) -> GoldTable:
    spec = spec or GOLD_TABLES[entity][name]
    return GoldTable(lake.gold(name, generation), spec.schema, spec.keys)


def gold(
    spark: SparkSession,
    lake: Lake,
    entity: str = "bookings",
    name: str = "bookings_monthly",
    generation: int | None = None,
    since: str = "progress",
    spec: Aggregate | None = None,
    measure: bool = False,
) -> RefreshResult:
    """Refresh one gold table of ``entity`` from its silver commits."""
    gen = lake.active_generation(spark, entity) if generation is None else generation
    spec = spec or GOLD_TABLES[entity][name]
    table = GoldTable(lake.gold(name, gen), spec.schema, spec.keys)
    return refresh(spark, lake.silver(entity, gen), table, spec, since=since, measure=measure)


def read_gold(spark: SparkSession, lake: Lake, entity: str = "bookings", name: str = "bookings_monthly") -> DataFrame:
    gen = lake.active_generation(spark, entity)
    return gold_table(lake, entity, name, gen).read(spark)


@dataclass
class JobReport:
    """Seconds per stage of one job run."""

    seconds: dict[str, float] = field(default_factory=dict)


def run_job(
    spark: SparkSession,
    lake: Lake,
    entity: str = "bookings",
    gold_tables: Iterable[str] | None = None,
    fmt: str = "json",
    report: JobReport | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bronze, silver and gold for one entity, in order; returns the first gold table.

    A stage starts only after the previous one succeeded; a failure raises
    :class:`StageFailed` naming the stage.  ``max_files_per_trigger`` splits a
    backlog into micro-batches of at most that many files, each a silver commit.
    """
    prepare(spark)
    names = list(gold_tables) if gold_tables is not None else list(GOLD_TABLES.get(entity, {}))
    stages: list[tuple[str, Callable[[], object]]] = [
        ("bronze", lambda: bronze(spark, lake, entity, fmt, max_files_per_trigger)),
        ("silver", lambda: silver(spark, lake, entity, max_files_per_trigger=max_files_per_trigger)),
    ]
    stages += [(f"gold:{n}", (lambda n=n: gold(spark, lake, entity, n))) for n in names]
    for stage, step in stages:
        started = time.monotonic()
        try:
            step()
        except Exception as exc:
            raise StageFailed(stage, exc) from exc
        if report is not None:
            report.seconds[stage] = time.monotonic() - started
    return read_gold(spark, lake, entity, names[0]) if names else read_silver_table(spark, lake, entity)


def full_rebuild(spark: SparkSession, lake: Lake, entity: str = "bookings", gold_tables: Iterable[str] | None = None) -> int:
    """Reload silver and gold of ``entity`` from bronze into a new generation.

    Data, stream progress and gold progress all start empty in the new
    generation, which becomes the one readers use only when complete.  A
    rebuild that stops halfway leaves the previous generation in service; the
    next rebuild starts over in yet another generation.  Returns it.
    """
    prepare(spark)
    names = list(gold_tables) if gold_tables is not None else list(GOLD_TABLES.get(entity, {}))
    known = [g for g, _ in lake.generations(spark, entity)]
    generation = max(known + [0]) + 1
    lake.record_generation(spark, entity, generation, "building")
    silver(spark, lake, entity, generation=generation)
    for name in names:
        gold(spark, lake, entity, name, generation=generation)
    lake.record_generation(spark, entity, generation, "active")
    return generation
