"""Ad hoc SQL queries over the survey tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavetally.plans.facts import read_current_facts
from wavetally.sinks.warehouse import Warehouse
from wavetally.sources.tables import read_table, table_names
from wavetally.waves import FACT_TABLE


def register_views(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> list[str]:
    """Register temp views for the survey tables in ``data_dir`` and all ``warehouse`` tables, and return their names.

    The warehouse takes precedence on a name conflict. The fact table is computed on the fly if it isn't stored.
    """
    store = Warehouse(spark, warehouse)
    table_dirs = dict.fromkeys(table_names(spark, data_dir, "survey_*"), data_dir)
    table_dirs |= {
        name: store.root for name in table_names(spark, store.root) if store.has(name)
    }
    views = {
        name: read_table(spark, base_dir, name)
        for name, base_dir in table_dirs.items()
        if name != FACT_TABLE
    }
    views[FACT_TABLE] = read_current_facts(spark, data_dir, warehouse)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)


def run_sql(
    spark: SparkSession, data_dir: str, statement: str, warehouse: str | None = None
) -> DataFrame:
    """Run a Spark SQL statement over the raw tables, the fact table and any warehouse tables."""
    register_views(spark, data_dir, warehouse)
    return spark.sql(statement)
