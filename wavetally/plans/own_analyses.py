"""Custom analyses: named Spark SQL queries and chart specs that users store in the warehouse."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame

from wavetally import filesystem
from wavetally.operators.charts import Chart
from wavetally.sinks.warehouse import Warehouse

STYLES = ("lines", "stacked")

_REQUIRED_CHART_FIELDS = ("analysis", "style", "x", "series")


def parse_chart(spec: Mapping) -> Chart:
    """Validate a chart spec and convert it to a ``Chart``.

    Required fields are ``analysis``, ``style``, the ``x`` column and ``series``, which maps value columns to
    legend labels. ``title``, ``x_title`` and ``y_title`` are optional.
    """
    missing = [field for field in _REQUIRED_CHART_FIELDS if not spec.get(field)]
    if missing:
        raise ValueError(f"The chart declaration lacks: {', '.join(missing)}.")
    if spec["style"] not in STYLES:
        raise ValueError(
            f"There is no chart style called {spec['style']!r}. Choose from: {', '.join(STYLES)}."
        )
    return Chart(
        title=spec.get("title", spec["analysis"]),
        y_title=spec.get("y_title", ""),
        series=dict(spec["series"]),
        stacked=spec["style"] == "stacked",
        x=spec["x"],
        x_title=spec.get("x_title", spec["x"]),
    )


class CustomAnalyses:
    """Manage the SQL queries and chart specs in a warehouse's ``_analyses`` directory."""

    def __init__(self, tables: Warehouse):
        self.spark = tables.spark
        self.folder = f"{tables.root}/_analyses"

    def _path(self, name: str, suffix: str) -> str:
        if not re.fullmatch("[A-Za-z][A-Za-z0-9_-]*", name):
            raise ValueError(
                f"{name!r} cannot name an analysis: use a letter, then letters, digits, '_' and '-'."
            )
        return f"{self.folder}/{name}.{suffix}"

    def names(self) -> list[str]:
        """Return the names of the stored analyses."""
        paths = filesystem.glob_paths(self.spark, self.folder, "*.sql")
        return [path.rpartition("/")[2].removesuffix(".sql") for path in paths]

    def store(self, name: str, statement: str) -> None:
        """Save a query under ``name``, overwriting any existing one."""
        filesystem.write_marker(
            self.spark, self._path(name, "sql"), statement.strip().removesuffix(";")
        )

    def store_chart(self, spec: Mapping) -> None:
        """Validate a chart spec with :func:`parse_chart` and save it under its analysis name."""
        parse_chart(spec)
        filesystem.write_marker(
            self.spark, self._path(spec["analysis"], "json"), json.dumps(spec)
        )

    def chart(self, name: str) -> Chart | None:
        """Return the chart defined for an analysis, if any."""
        spec_json = filesystem.read_marker(self.spark, self._path(name, "json"))
        return parse_chart(json.loads(spec_json)) if spec_json else None

    def run(
        self,
        name: str,
        table_names: Collection[str],
        read_table: Callable[[str], DataFrame],
    ) -> DataFrame:
        """Run a stored analysis, reading only the tables in ``table_names`` that it references.

        The statement runs as a subquery, so it is read-only and leaves no temporary views in the session.
        """
        statement = filesystem.read_marker(self.spark, self._path(name, "sql"))
        inputs = {
            table: read_table(table)
            for table in table_names
            if re.search(rf"(?i)\b{table}\b", statement)
        }
        ctes = ", ".join(f"{table} AS (SELECT * FROM {{{table}}})" for table in inputs)
        query = f"SELECT * FROM (\n{statement}\n)"
        if not inputs:
            return self.spark.sql(query)
        return self.spark.sql(
            f"WITH {ctes} " + query.replace("{", "{{").replace("}", "}}"), **inputs
        )
