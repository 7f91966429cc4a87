"""Layer tables under their names in the session catalog.

Each layer table becomes an external table over its lake folder, such as
``gold.bi_source``, with the months as partitions. The tables carry a property
that names their lake; a table without it belongs to someone else and is never
touched.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from meterflow import contract as C
from meterflow.operators import transforms as T
from meterflow.sources.lake import Lake

WAREHOUSE_PROPERTY = "meterflow.warehouse"
SOURCE_PROPERTY = "meterflow.source"
LAYER_SCHEMAS = {
    C.BRONZE: T.BRONZE_SCHEMA,
    C.SILVER: T.BRONZE_SCHEMA,
    C.GOLD_AI: T.BRONZE_SCHEMA,
    C.GOLD_BI: T.GOLD_BI_SCHEMA,
}


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _properties(spark: SparkSession, name: str) -> dict[str, str] | None:
    """Properties of a table or view; None if the name is free."""
    if not spark.catalog.tableExists(name):
        return None
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def published_warehouse(spark: SparkSession, source: str) -> str | None:
    """The lake that the layer tables show, if they were published from ``source``.

    Raises ValueError if a layer's name is taken by a table of someone else.
    """
    held = {".".join(t): _properties(spark, ".".join(t)) for t in LAYER_SCHEMAS}
    if foreign := [name for name, p in held.items() if p is not None and WAREHOUSE_PROPERTY not in p]:
        raise ValueError(f"tables of others hold the names {', '.join(sorted(foreign))}")
    lakes = {p[WAREHOUSE_PROPERTY] for p in held.values() if p and p.get(SOURCE_PROPERTY) == source}
    return lakes.pop() if len(lakes) == 1 else None


def publish_layers(lake: Lake, source: str) -> None:
    """Show the lake's current months under the layers' names, creating what is absent.

    Tables published from another lake move to this one; the other lake's files stay.
    """
    spark = lake.spark
    published_warehouse(spark, source)  # stops before any change if a name is taken
    for (layer, table), schema in LAYER_SCHEMAS.items():
        name = f"{layer}.{table}"
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")
        properties = _properties(spark, name)
        if properties is not None and properties[WAREHOUSE_PROPERTY] != lake.warehouse:
            spark.sql(f"DROP TABLE {name}")  # external: only the entry in the catalog goes
            properties = None
        if properties is None:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
            spark.sql(
                f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({C.PARTITION_COLUMN}) "
                f"LOCATION {_quoted(lake.path((layer, table)))} TBLPROPERTIES "
                f"('{WAREHOUSE_PROPERTY}' = {_quoted(lake.warehouse)}, '{SOURCE_PROPERTY}' = {_quoted(source)})"
            )
        if lake.exists((layer, table)):
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        spark.catalog.refreshTable(name)
