"""Input and output locations for jobs, plus the preprocessing steps most jobs share."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from typing import TypeVar

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from filmkin.operators.catalog import KEY, LABEL_COLUMNS, build_catalog
from filmkin.operators.ranking import NumberedRows, assign_row_ids, sort_globally
from filmkin.recipes import Recipe, StopLists
from filmkin.session import run_concurrently
from filmkin.sources import filesystem, schemas
from filmkin.sources.scratch import materialize, get_checkpoint_dir
from filmkin.sources.table import Table

logger = logging.getLogger(__name__)

MAX_STOP_WORDS = 100_000
STOP_WORDS_CONF_KEY = "spark.filmkin.stopWords"
ENGLISH = "english"

T = TypeVar("T")


class Workspace:
    """Access to input tables at `<data_dir>/<name>.parquet` and outputs at `<out_dir>/<name>`.

    Jobs that share an `out_dir` reuse and resume each other's tables. If it is omitted, outputs go
    to a new directory under the session's checkpoint directory. `stop_words`, which falls back to
    the `STOP_WORDS_CONF_KEY` config, overrides the stop words input with either the path of
    another Parquet table or `ENGLISH` for Spark's built-in list.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        stop_words: str | None = None,
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self._out_dir = str(out_dir).rstrip("/") if out_dir else None
        self._stop_words = str(
            stop_words
            or spark.conf.get(STOP_WORDS_CONF_KEY, self.input_path("stop_words"))
        )
        self._name = f"filmkin-output-{uuid.uuid4().hex}"
        self._inputs: dict[str, DataFrame] = {}
        self._counts: dict[Recipe, DataFrame] = {}
        self._models: dict[Recipe, DataFrame] = {}
        self._indexes: dict[Recipe, NumberedRows] = {}

    @property
    def out_dir(self) -> str:
        """The directory for output tables and streaming checkpoints."""
        return self._out_dir or f"{get_checkpoint_dir(self.spark)}/{self._name}"

    def input_path(self, name: str) -> str:
        """Return the path of an input table's Parquet file or directory."""
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read an input table and validate it against its declared schema."""
        if name not in self._inputs:
            df = self.spark.read.parquet(self.input_path(name))
            self._inputs[name] = schemas.enforce_schema(
                df, schemas.INPUT_SCHEMAS[name], name
            )
        return self._inputs[name]

    def table(self, name: str) -> Table:
        """Return a handle to an output table."""
        return Table(self.spark, f"{self.out_dir}/{name}")

    def label(self, input_names: Sequence[str], *settings: object) -> str:
        """Return an idempotency label for a write determined only by these inputs and settings."""
        # Only a caller-supplied out_dir can contain results computed from different input files.
        paths = [self.input_path(name) for name in input_names]
        fingerprint = (
            filesystem.fingerprint_files(self.spark, paths) if self._out_dir else paths
        )
        return hashlib.sha256(repr((fingerprint, settings)).encode()).hexdigest()[:16]

    def recipe_label(self, recipe: Recipe, *settings: object) -> str:
        """Return the `label` for the result of applying a recipe to the catalog."""
        recipe_params = [
            getattr(value, "__qualname__", value) for value in vars(recipe).values()
        ]
        return self.label(
            ["movies", "credits"],
            recipe_params,
            self._stop_lists_for(recipe),
            *settings,
        )

    def refresh_label(self, recipe: Recipe, *settings: object) -> str:
        """Return the label for applying the movie change feed on top of a `recipe_label` write."""
        return f"{self.recipe_label(recipe, *settings)}-{self.label(['movie_changes'])}"

    @cached_property
    def catalog(self) -> DataFrame:
        """The catalog built from the `movies` and `credits` inputs."""
        return build_catalog(self.read("movies"), self.read("credits"))

    def with_catalog(self, catalog: DataFrame) -> Workspace:
        """Return a workspace for another catalog, with the same stop words and separate outputs."""
        workspace = Workspace(self.spark, self.data_dir)
        workspace.catalog, workspace.stop_lists = catalog, self.stop_lists
        return workspace

    def store_catalog(self) -> DataFrame:
        """Materialize the catalog, for jobs that read it several times."""
        self.catalog = materialize(self.catalog)
        return self.catalog

    def for_each(
        self, recipes: Iterable[Recipe], func: Callable[[Recipe], T]
    ) -> dict[str, T]:
        """Run `func` on the recipes concurrently and return the results keyed by recipe name."""
        self.store_catalog()
        recipes_by_name = {recipe.name: recipe for recipe in recipes}
        return dict(
            zip(
                recipes_by_name,
                run_concurrently(self.spark, func, recipes_by_name.values()),
            )
        )

    @cached_property
    def films(self) -> DataFrame:
        """Materialized (row_id, id, movie_id, title) rows, with the row ids of every `index`."""
        if self._indexes:
            return next(iter(self._indexes.values())).rows.drop("vector")
        return assign_row_ids(
            sort_globally(self.catalog.select(*LABEL_COLUMNS), KEY)
        ).rows

    @cached_property
    def stop_lists(self) -> StopLists:
        """Stop words by list name. They are embedded in the query plan, so the count is limited."""
        if self._stop_words == ENGLISH:
            english_words = StopWordsRemover.loadDefaultStopWords(ENGLISH)
            return {"short": english_words, "long": english_words}
        if not filesystem.exists(self.spark, self._stop_words):
            raise FileNotFoundError(
                f"no stop words at {self._stop_words}; to use Spark's list, which changes scores,"
                f" set {STOP_WORDS_CONF_KEY} to '{ENGLISH}'"
            )
        raw_df = self.spark.read.parquet(self._stop_words)
        words_df = schemas.enforce_schema(
            raw_df, schemas.INPUT_SCHEMAS["stop_words"], "stop_words"
        )
        rows = words_df.dropna().take(MAX_STOP_WORDS + 1)
        if len(rows) > MAX_STOP_WORDS:
            raise ValueError(f"stop_words holds more than {MAX_STOP_WORDS} rows")
        words_by_list = defaultdict(list)
        for word, list_name in sorted(rows):
            words_by_list[list_name].append(word)
        for missing in sorted({"short", "long"} - set(words_by_list)):
            logger.warning(
                "%s has no list '%s'; it removes no words", self._stop_words, missing
            )
        return dict(words_by_list)

    def tokens(self, recipe: Recipe) -> DataFrame:
        """Return the catalog with the recipe's `tokens` column."""
        return recipe.tokens(self.catalog, self._stop_lists_for(recipe))

    def counts(
        self, recipe: Recipe, columns: Sequence[str] = KEY, df: DataFrame | None = None
    ) -> DataFrame:
        """Return `columns` and the recipe's term `counts` for `df` (default: the catalog)."""
        df = self.catalog if df is None else df
        return recipe.counts(df, self._stop_lists_for(recipe)).select(
            *columns, "counts"
        )

    def stored_counts(self, recipe: Recipe) -> DataFrame:
        """Return (id, movie_id, title, counts), materialized once for fitting and weighting."""
        if recipe not in self._counts:
            self._counts[recipe] = materialize(self.counts(recipe, LABEL_COLUMNS))
        return self._counts[recipe]

    def fitted_model(self, recipe: Recipe) -> DataFrame:
        """Load the recipe's model for the current inputs, fitting and saving it first if needed."""
        return self.table(f"{recipe.name}_model").ensure(
            self.recipe_label(recipe),
            lambda: recipe.weighting.fit(self.stored_counts(recipe)),
        )

    def model(self, recipe: Recipe) -> DataFrame:
        """Load the latest version of the `fitted_model`, including any refreshes."""
        self.fitted_model(recipe)
        self._models[recipe] = self.table(f"{recipe.name}_model").read()
        return self._models[recipe]

    def vectors(self, recipe: Recipe) -> DataFrame:
        """Return (id, movie_id, title, vector) with unit vectors, using `model` if it is loaded."""
        if recipe.weighting.needs_model:
            return recipe.weighting.vectors(
                self.stored_counts(recipe), self._models.get(recipe)
            )
        return recipe.weighting.vectors(self.counts(recipe, LABEL_COLUMNS))

    def index(self, recipe: Recipe) -> NumberedRows:
        """Return materialized (row_id, id, movie_id, title, vector), numbered by (id, movie_id)."""
        if recipe not in self._indexes:
            self._indexes[recipe] = assign_row_ids(self._sorted_vectors(recipe))
        return self._indexes[recipe]

    def _sorted_vectors(self, recipe: Recipe) -> DataFrame:
        if recipe.weighting.needs_model:
            return sort_globally(self.vectors(recipe), KEY)
        # A global sort scans its input twice, so apply per-row transformations after it.
        term_counts = self.counts(
            recipe, LABEL_COLUMNS, sort_globally(self.catalog, KEY)
        )
        return recipe.weighting.vectors(term_counts)

    def _stop_lists_for(self, recipe: Recipe) -> StopLists:
        return self.stop_lists if recipe.stop_list else {}
