"""Test helpers for writing small input tables and comparing results."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from filmkin.duckdb_sql import load_sql
from filmkin.sources.schemas import INPUT_SCHEMAS


def names_json(*names: str) -> str:
    return json.dumps([{"id": index, "name": name} for index, name in enumerate(names)])


def crew_json(*members: tuple[str, str]) -> str:
    return json.dumps([{"name": name, "job": job} for name, job in members])


def add_parquet_file(data_dir: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Append one Parquet file to an input table. Short rows are padded with nulls."""
    schema = to_arrow_schema(INPUT_SCHEMAS[table])
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), part_path)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables and return their directory. Unspecified tables are empty."""
    for table in INPUT_SCHEMAS:
        add_parquet_file(data_dir, table, tables.get(table, ()))
    return str(data_dir)


def write_films_with_plots(
    data_dir: Path, plots: Sequence[str], **tables: Iterable[Sequence]
) -> str:
    """Write input tables with one film per plot: zero-based ID n, title "Film n", no metadata."""
    return write_tables(
        data_dir,
        movies=[(n, f"Film {n}", plot, "[]", "[]") for n, plot in enumerate(plots)],
        credits=[(n, f"Film {n}", "[]", "[]") for n in range(len(plots))],
        **tables,
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir: str, query_name: str) -> pa.Table:
    """Run the named SQL query in DuckDB against the tables in `data_dir`."""
    return run_sql(data_dir, load_sql(query_name))


def rows_of(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in canonical order, converting aware timestamps to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted((tuple(map(_normalize_value, row)) for row in result), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    if isinstance(expected, pa.Table):
        assert list(actual.schema.names) == expected.schema.names
    actual = rows_of(actual)
    expected = rows_of(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def reference_cosines(
    data_dir: str, features_query: str, value: str
) -> tuple[dict[tuple, int], np.ndarray]:
    """Return each catalog key's row index and the cosine similarity matrix of a feature query."""
    row_index = {
        row[1:3]: row[0]
        for row in rows_of(run_reference_query(data_dir, "title_index"))
    }
    postings = defaultdict(dict)
    for entry in run_reference_query(data_dir, features_query).to_pylist():
        postings[entry["term"]][row_index[entry["id"], entry["movie_id"]]] = entry[
            value
        ]
    dot_products = np.zeros((len(row_index), len(row_index)))
    for weights in postings.values():
        row_ids = list(weights)
        values = list(weights.values())
        dot_products[np.ix_(row_ids, row_ids)] += np.outer(values, values)
    norms = np.sqrt(np.where(dot_products.diagonal() > 0, dot_products.diagonal(), 1))
    return row_index, dot_products / np.outer(norms, norms)


def reference_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in `edges` to the smallest node ID in its connected component."""
    components: dict[int, set[int]] = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on `df`, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_scan_row_counts(df: DataFrame) -> Iterator[tuple[str, int]]:
    """Yield each file scan's root paths and output row count. Call after an action on `df`."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        elif node_type == "FileSourceScanExec":
            root_paths = node.relation().location().rootPaths().mkString(" ")
            yield root_paths, node.metrics().apply("numOutputRows").value()
        stack += map(node.children().apply, range(node.children().size()))


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by a local session while running `action`."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (v is None, 0 if v is None or isinstance(v, float) else v) for v in row
    ]
    return non_float_key, [f"{v:.7f}" for v in row if isinstance(v, float)]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b
