"""Config-driven staging: copy each active source table into its sink, audited.

Only the copy configuration (a handful of rows) is collected on the driver.
Each copy is one distributed read-convert-write, counted with ``observe`` so
the row count costs no second pass.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.names import plain_identifier_col, qualified_name
from starload.operators.conform import apply_defaults, conform
from starload.plans.runs import LOG_TABLE, begin_run, end_run
from starload.session import new_run_root
from starload.sources.files import read_source
from starload.sources.specs import COPY_CONFIG, STAGING, ColumnSpec, TableSpec, is_declared, spec_for, spec_of
from starload.sources.store import TableStore

NAME_COLUMNS = ["source_schema", "source_table", "sink_schema", "sink_table"]
CONFIG_COLUMNS = ["config_id", *NAME_COLUMNS, "load_order", "is_active"]


class ConfigError(ValueError):
    """An active copy configuration that would make a staging run unsafe."""


def _active(config: DataFrame) -> DataFrame:
    return config.where(F.col("is_active") == F.lit(True))


def active_copy_config(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active config rows in the order the copies start (load_order, then config_id)."""
    config = _active(read_source(spark, source_dir, "copy_config"))
    position = F.row_number().over(Window.orderBy("load_order", "config_id")).cast("int")
    return config.select(position.alias("position"), *CONFIG_COLUMNS)


def config_problems(config: DataFrame) -> DataFrame:
    """(config_id, problem) for active rows sharing a sink or holding unfit names."""
    active = _active(config)
    sink = [F.lower("sink_schema"), F.lower("sink_table")]
    shared = active.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*sink))).where(F.col("_n") > 1)
    bad = F.lit(False)
    for c in NAME_COLUMNS:
        bad = bad | ~plain_identifier_col(F.col(c))
    return shared.select("config_id", F.lit("shared_sink").alias("problem")).unionByName(
        active.where(bad).select("config_id", F.lit("bad_name").alias("problem"))
    )


def validate_copy_config(spark: SparkSession, source_dir: str) -> DataFrame:
    return config_problems(read_source(spark, source_dir, "copy_config"))


def copy_plan(config: DataFrame) -> list[dict]:
    """The validated active rows in start order, each with its ``sink`` as schema.table; raises ConfigError before any copy."""
    problems = config_problems(config).collect()
    if problems:
        raise ConfigError(f"unsafe copy configuration: {[tuple(p) for p in problems]}")
    sink = F.lower(qualified_name(F.col("sink_schema"), F.col("sink_table"))).alias("sink")
    rows = _active(config).select(*CONFIG_COLUMNS, sink).orderBy("load_order", "config_id").collect()
    return [r.asDict() for r in rows]


def to_sink(store: TableStore, sink: str, source: DataFrame) -> DataFrame:
    """``source`` converted to the sink's columns.

    A sink without a declared spec must exist; its own columns, with the lengths
    and rounding kept in their metadata, then say what to convert to.
    """
    if is_declared(sink):
        return conform(source, spec_for(sink))
    schema = store.read(sink).schema
    converted = conform(source, spec_of(sink, schema))
    return converted.select(*[F.col(f.name).alias(f.name, metadata=f.metadata) for f in schema.fields])


def stage_from_config(
    spark: SparkSession,
    config: DataFrame,
    source_roots: dict[str, str],
    store: TableStore,
    parallel_copies: int = 4,
) -> list[dict]:
    """Run every active copy; return (config_id, source_table, sink_table, rows_copied) dicts.

    All sources are resolved first, so a missing table fails before any sink
    is touched.  Copies are started in load order on up to
    ``parallel_copies`` threads, each a separate Spark job, so small tables
    do not leave the cluster idle.  Each sink gets a new committed version;
    sinks of inactive rows are not touched.  The first failure is raised
    after the running copies finish.
    """
    plan = copy_plan(config)
    prepared = []
    for row in plan:
        schema = row["source_schema"].lower()
        if schema not in source_roots:
            raise ConfigError(f"config {row['config_id']}: no location for source schema {row['source_schema']}")
        src = read_source(spark, source_roots[schema], row["source_table"])
        prepared.append((row, to_sink(store, row["sink"], src)))

    def copy(item) -> dict:
        row, converted = item
        obs = Observation(f"copy_{row['config_id']}")
        store.write(row["sink"], converted.observe(obs, F.count(F.lit(1)).alias("rows")))
        return {
            "config_id": row["config_id"],
            "source_table": row["source_table"],
            "sink_table": row["sink_table"],
            "rows_copied": int(obs.get["rows"]),
        }

    with ThreadPoolExecutor(max_workers=max(1, parallel_copies)) as pool:
        # inheritable_thread_target ties each copy to a JVM thread that ends with it.
        futures = [pool.submit(inheritable_thread_target(copy), item) for item in prepared]
    return [f.result() for f in futures]


COPY_RESULT_SCHEMA = "config_id bigint, source_table string, sink_table string, rows_copied bigint"


def current_config(spark: SparkSession, source_dir: str, store: TableStore) -> DataFrame:
    """The copy configuration kept in ``store``, or the landed one if it keeps none."""
    return store.read("etl.copy_config") if store.exists("etl.copy_config") else read_source(spark, source_dir, "copy_config")


def stage_tables(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stage every active config row's table; one result row per copy."""
    store = TableStore(spark, root or new_run_root(spark, "stage_tables"))
    results = stage_from_config(spark, current_config(spark, source_dir, store), {"sales": source_dir}, store)
    return spark.createDataFrame(results, COPY_RESULT_SCHEMA)


CUSTOMER_UPDATES_SINK = TableSpec(
    "stg",
    "customer_updates",
    (*STAGING["customers"].columns, ColumnSpec("batch_no", "int"), ColumnSpec("extracted_at", "timestamp_ntz", whole_seconds=True)),
)


def add_copy(spark: SparkSession, source_dir: str, store: TableStore, source: str, sink: str) -> None:
    """Add a config row that copies ``source`` to ``sink``; the other columns take their defaults."""
    config = current_config(spark, source_dir, store).select(*CONFIG_COLUMNS)
    top = config.agg(F.max("config_id")).first()[0] or 0
    row = spark.createDataFrame([(top + 1, *source.split("."), *sink.split("."))], ["config_id", *NAME_COLUMNS])
    store.write("etl.copy_config", config.unionByName(apply_defaults(row, COPY_CONFIG)))


def onboard_source_table(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stage the customer extracts too, by one more config row and an empty sink.

    Staging learns the new table's types from the sink's columns alone.  Returns
    the sink's rows after a run that staged all active tables.
    """
    store = TableStore(spark, root or new_run_root(spark, "onboard_source_table"))
    sink = CUSTOMER_UPDATES_SINK.qualified
    store.write_empty(sink, CUSTOMER_UPDATES_SINK.described_schema)
    add_copy(spark, source_dir, store, "sales.customer_updates", sink)
    stage_tables(spark, source_dir, store.root)
    return store.read(sink)


def staged_sink_counts(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """(sink_table, row_count) of each active sink's current version under ``root``."""
    store = TableStore(spark, root)
    frames = []
    for row in copy_plan(read_source(spark, source_dir, "copy_config")):
        frames.append(
            store.read(row["sink"]).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(row["sink_table"]).alias("sink_table"), "row_count"
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def audited_staging_run(
    spark: SparkSession,
    source_dir: str,
    run_id: str = "manual-staging-run",
    pipeline_name: str = "stage_tables",
    clock: dt.datetime | None = None,
    root: str | None = None,
) -> DataFrame:
    """Staging wrapped in the run log: STARTED before, SUCCESS or FAILED after.

    The log continues from the one under ``root``, if there is one, else from the
    ``run_log`` source table.  Each log change is a new version of ``dw.etl_log``, so the previous log
    stays readable.  Any failure closes the run as FAILED and re-raises.
    """
    store = TableStore(spark, root or new_run_root(spark, "audited_staging_run"))
    begin_run(store, read_source(spark, source_dir, "run_log"), run_id, pipeline_name, clock)
    try:
        config = current_config(spark, source_dir, store)
        results = stage_from_config(spark, config, {"sales": source_dir}, store)
    except Exception:
        end_run(store, run_id, "FAILED", None, clock)
        raise
    end_run(store, run_id, "SUCCESS", sum(r["rows_copied"] for r in results), clock)
    return store.read(LOG_TABLE).where(F.col("run_id") == run_id)


def truncate_load(store: TableStore, sink: str, source: DataFrame) -> DataFrame:
    """Replace an existing sink's rows with ``source``, keeping the sink's definition.

    Columns are matched by name and cast to the sink's existing types; a
    source column the sink lacks is an error.  The new rows become a new
    committed version, so the old rows are gone and rerunning gives the same
    contents.
    """
    current = store.read(sink)
    by_lower = {c.lower(): c for c in source.columns}
    extra = sorted(set(by_lower) - {f.name.lower() for f in current.schema.fields})
    if extra:
        raise ValueError(f"sink {sink} has no column for {extra}")
    cols = [
        (F.col(f"`{by_lower[f.name.lower()]}`") if f.name.lower() in by_lower else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in current.schema.fields
    ]
    store.write(sink, source.select(*cols))
    return store.read(sink)


SOURCE_TABLES = ["categories", "products", "customers", "order_headers", "order_items"]


def table_row_counts(spark: SparkSession, source_dir: str, tables: list[str] = SOURCE_TABLES) -> DataFrame:
    """(table_name, row_count) for each source table, repeats included, in one union."""
    frames = [
        read_source(spark, source_dir, t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in tables
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
