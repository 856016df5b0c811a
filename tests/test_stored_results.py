"""Tests for jobs that persist tables: reruns, resumption, reuse, refreshes and job options."""

from __future__ import annotations

from pathlib import Path

import pytest
from filmkin.plans import catalog
from filmkin.recipes import PLOT_SMOOTH
from filmkin.sources.schemas import SchemaError
from filmkin.sources.table import Table
from filmkin.workspace import Workspace
from tests.support import (
    add_parquet_file,
    rows_of,
    write_tables,
)


def test_schema_error_reports_type_mismatches_and_missing_columns(spark, tmp_path):
    spark.sql("SELECT '1' AS id, '' AS title").write.parquet(
        f"{tmp_path}/movies.parquet"
    )
    with pytest.raises(
        SchemaError, match="id must be bigint but is string.*overview.*missing"
    ):
        catalog.catalog_build(spark, str(tmp_path))


def test_rejected_rows_retain_source_columns(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, movies=[(1, "A", "plot", "[]", "[]", "en")], credits=[(2, "B", "[1]")]
    )
    catalog.catalog_rejects(spark, data_dir, out_dir=f"{data_dir}/out")
    rejected_df = Table(spark, f"{data_dir}/out/catalog_rejects").read()
    columns = ["source_id", "overview", "original_language", "cast_list", "reason"]
    assert rows_of(rejected_df.select(columns)) == [
        (1, "plot", "en", None, "no_title_match"),
        (2, None, None, "[1]", "null_field"),
    ]


def test_saved_model_is_reused_until_inputs_change(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, movies=[(1, "A", "old", "[]", "[]")], credits=[(1, "A", "[]", "[]")]
    )

    def count_terms_and_versions():
        model_df = Workspace(spark, data_dir, f"{data_dir}/out").model(PLOT_SMOOTH)
        return model_df.count(), len(
            list(Path(data_dir, "out/plot_smooth_model").iterdir())
        )

    assert count_terms_and_versions() == count_terms_and_versions() == (1, 1)
    add_parquet_file(data_dir, "movies", [(2, "A", "new", "[]", "[]")])
    assert count_terms_and_versions() == (2, 2)
