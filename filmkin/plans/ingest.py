"""Jobs that ingest CSV files."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filmkin.operators.catalog import (
    CREDIT_FIELDS,
    LABEL_COLUMNS,
    MOVIE_FIELDS,
    build_catalog,
    split_by_id_validity,
)
from filmkin.operators.neighbors import DEFAULT_TOP_K
from filmkin.operators.recommend import recommend, recommend_many
from filmkin.operators.reshaping import union_with_label
from filmkin.plans.examples import EXAMPLE_TITLE
from filmkin.recipes import (
    COMBINED,
    METADATA_CAPPED,
    METADATA_WORDS,
    PLOT_HASHED,
    PLOT_SMOOTH,
    RECIPES,
    Recipe,
)
from filmkin.session import run_concurrently
from filmkin.sources.csv_files import (
    CsvReadResult,
    write_csv_with_headers,
    write_csv_records,
    read_csv_files,
)
from filmkin.sources.schemas import INPUT_SCHEMAS
from filmkin.sources.scratch import new_scratch_path
from filmkin.workspace import Workspace

_REQUIRED_COLUMNS = {
    "movies": ("id", *MOVIE_FIELDS),
    "credits": ("movie_id", *CREDIT_FIELDS),
}


def ingest_movies_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    check_ids: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Load movie CSV files into `movies` and quarantine malformed records in `movies_malformed`.

    Files are read from `csv_dir`, or generated from the `movies_csv` input if it is not set. With
    `check_ids`, rows with a null id and conflicting rows that share an id are written to
    `movies_bad_ids` and excluded from the result, making it safe for downstream jobs.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    df = _write_ingested_table(
        workspace,
        "movies",
        _load_csv_input(workspace, "movies", csv_dir, INPUT_SCHEMAS["movies"]),
    )
    return _filter_valid_ids(workspace, "movies", df) if check_ids else df


def ingest_credits_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    check_ids: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Load credit CSV files into `credits` and quarantine malformed records in `credits_malformed`.

    Files are read from `csv_dir`, or generated from the `credits_csv` input if it is not set.
    See `ingest_movies_csv` for `check_ids`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    df = _write_ingested_table(
        workspace,
        "credits",
        _load_csv_input(workspace, "credits", csv_dir, INPUT_SCHEMAS["credits"]),
    )
    return _filter_valid_ids(workspace, "credits", df) if check_ids else df


def recommend_from_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    title: str = EXAMPLE_TITLE,
    count: int = DEFAULT_TOP_K,
    recipes: Sequence[str] = (PLOT_HASHED.name, METADATA_CAPPED.name),
    movies_dir: str | None = None,
    credits_dir: str | None = None,
    stop_words: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Ingest the movie and credit CSV files and return recommendations for `title` per recipe.

    Files in `movies_dir` and `credits_dir` only need the columns that the recipes use. Rows with a
    null id and conflicting rows that share an id are quarantined in `<table>_bad_ids`.
    """
    workspace = Workspace(spark, data_dir, out_dir, stop_words)
    csv_dirs = {"movies": movies_dir, "credits": credits_dir}
    catalog_workspace = _build_catalog_workspace(
        workspace,
        lambda name: _load_csv_input(
            workspace, name, csv_dirs[name], _required_schema(name)
        ),
    )
    results = catalog_workspace.for_each(
        (RECIPES[name] for name in recipes),
        lambda recipe: recommend(
            catalog_workspace.vectors(recipe), [title], recipe, count
        ),
    )
    return union_with_label("recipe", results).select(
        "recipe", "rank", *LABEL_COLUMNS, "similarity"
    )


def neighbors_from_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = DEFAULT_TOP_K,
    recipes: Sequence[str] = (PLOT_SMOOTH.name, METADATA_WORDS.name, COMBINED.name),
    movies_dir: str | None = None,
    credits_dir: str | None = None,
    stop_words: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Ingest the movie and credit CSV files and return every title's neighbors per recipe.

    Each file is parsed using its own header, and only the columns that the recipes use are
    validated. A file missing one of them is quarantined with the malformed records, and rows with
    a null or conflicting id are quarantined in `<table>_bad_ids`.
    `stop_words` is a Parquet table or 'english', and defaults to the `stop_words` input.
    """
    workspace = Workspace(spark, data_dir, out_dir, stop_words)
    csv_dirs = {"movies": movies_dir, "credits": credits_dir}

    def read_input(name: str) -> CsvReadResult:
        if csv_dirs[name]:
            return read_csv_files(
                spark, csv_dirs[name], _required_schema(name), strict=False
            )
        landing_dir = new_scratch_path(spark, "landing")
        rejected_df = write_csv_with_headers(workspace.read(f"{name}_csv"), landing_dir)
        result = read_csv_files(
            spark, landing_dir, _required_schema(name), line_end="\n", strict=False
        )
        return CsvReadResult(result.rows, result.malformed.unionByName(rejected_df))

    def recommend_all(recipe: Recipe) -> DataFrame:
        films = catalog_workspace.index(recipe).rows
        return recommend_many(films, films, recipe, count)

    catalog_workspace = _build_catalog_workspace(workspace, read_input)
    results = catalog_workspace.for_each(
        (RECIPES[name] for name in recipes), recommend_all
    )
    return union_with_label("recipe", results).select(
        "recipe", "query_title", "rank", *LABEL_COLUMNS, "similarity"
    )


def _required_schema(name: str) -> StructType:
    return StructType(
        [INPUT_SCHEMAS[name][column] for column in _REQUIRED_COLUMNS[name]]
    )


def _load_csv_input(
    workspace: Workspace, name: str, csv_dir: str | None, schema: StructType
) -> CsvReadResult:
    """Read the `schema` columns from `csv_dir` if set, otherwise all columns from `<name>_csv`."""
    if csv_dir:
        return read_csv_files(workspace.spark, csv_dir, schema)
    landing_dir = new_scratch_path(workspace.spark, "landing")
    rejected_df = write_csv_records(workspace.read(f"{name}_csv"), landing_dir)
    result = read_csv_files(
        workspace.spark,
        landing_dir,
        INPUT_SCHEMAS[name],
        INPUT_SCHEMAS[name].names,
        line_end="\n",
    )
    return CsvReadResult(result.rows, result.malformed.unionByName(rejected_df))


def _write_ingested_table(
    workspace: Workspace, name: str, result: CsvReadResult
) -> DataFrame:
    workspace.table(f"{name}_malformed").replace(result.malformed)
    return workspace.table(name).replace(result.rows)


def _filter_valid_ids(workspace: Workspace, name: str, df: DataFrame) -> DataFrame:
    valid_df, invalid_df = split_by_id_validity(df, _REQUIRED_COLUMNS[name][0])
    workspace.table(f"{name}_bad_ids").replace(invalid_df)
    return valid_df


def _build_catalog_workspace(
    workspace: Workspace, read_input: Callable[[str], CsvReadResult]
) -> Workspace:
    def ingest_table(name: str) -> DataFrame:
        return _filter_valid_ids(
            workspace, name, _write_ingested_table(workspace, name, read_input(name))
        )

    return workspace.with_catalog(
        build_catalog(
            *run_concurrently(workspace.spark, ingest_table, _REQUIRED_COLUMNS)
        )
    )
