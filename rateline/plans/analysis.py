"""The ratings analysis as a chain of materialized, restartable stages.

    ratings ─ triage (clean | quarantine) ─ latest ──┐
    movies ──────────────────────────────────────────┴ join, derive features ─ model_input
    model_input ─ holdout (p 0.1, seed 1) ─ dev / validation
    dev ─ nested holdout (p 0.2, seed 2) ─ train / test
    dev ─ one nested fit: on its train rows the unregularized model and the
          regularized model at every lambda of the grid, and on all its rows the
          regularized refit at every lambda, as slots of the same effect tables
    test ─ one scoring pass of every train slot ─ best lambda
    validation ─ scored by the development slot of the best lambda

Every stage is one Parquet table in the analysis workspace; a stage that is already
complete is read back, so a stopped run resumes and a rerun gives the same outputs.
The splits table is partitioned by split label, so reading one split prunes the rest.
"""

from __future__ import annotations

import hashlib
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateline.operators import cleaning, effects, relational, sampling
from rateline.operators.effects import BiasModel
from rateline.plans.stored import StoredTables, buckets_for
from rateline.plans.workspace import Workspace
from rateline.session import file_system
from rateline.sources import archives
from rateline.sources.tables import Tables

HOLDOUT = (0.1, 1)
INNER = (0.2, 2)
MAX_SLOTS = 32
SPLITS = ["train", "test", "validation"]


class Analysis:
    def __init__(self, spark: SparkSession, data_dir: str, workspace: Workspace | None = None,
                 holdout: tuple[float, int] = HOLDOUT, inner: tuple[float, int] = INNER,
                 lambdas: list[float] | None = None):
        self.spark = spark
        self.tables = Tables(spark, data_dir)
        self.holdout_params = holdout
        self.inner_params = inner
        self.lambdas = list(lambdas if lambdas is not None else effects.LAMBDA_GRID)
        params = {"holdout": holdout, "inner": inner, "lambdas": self.lambdas}
        self.ws = workspace or Workspace.for_inputs(
            spark, [self.tables.ratings_path, self.tables.movies_path], params)
        self.error = "rmse"  # the score that the best lambda has least of

    # Ingest ---------------------------------------------------------------------
    def ratings(self) -> DataFrame:
        return self.tables.ratings()

    def movies(self) -> DataFrame:
        return self.tables.movies()

    @property
    def triaged(self) -> DataFrame:
        """Distinct raw rows with their copies and validation reason; not stored as a whole."""
        return cleaning.triage_ratings(self.ratings())

    @cached_property
    def clean(self) -> DataFrame:
        _ = self.quarantine
        return self.ws.table("clean_ratings", lambda: cleaning.clean_part(self.triaged))

    @cached_property
    def quarantine(self) -> DataFrame:
        return self.ws.table("ratings_quarantine", lambda: cleaning.quarantine_part(self.triaged))

    @property
    def latest(self) -> DataFrame:
        """The current ratings straight from the raw rows, for readers that need them once."""
        return cleaning.current_ratings(cleaning.clean_part(self.triaged))

    @cached_property
    def stored(self) -> StoredTables:
        """The stored current ratings, which later deliveries can be merged into."""
        return StoredTables(self.spark, self.ws.path("stored"))

    @cached_property
    def current(self) -> DataFrame:
        if "current" not in self.stored.tables:
            fs, path = file_system(self.spark, self.tables.ratings_path)
            buckets = buckets_for(fs.getContentSummary(path).getLength())
            self.stored.merge("current", self.latest, cleaning.PAIR, cleaning.merge_current, buckets)
            self.stored.publish()
        return self.stored.read("current")

    @cached_property
    def model_input(self) -> DataFrame:
        def build():
            _ = self.quarantine
            rated = relational.join_movies(self.latest, self.movies())
            return relational.derive_features(rated).select(*relational.MODEL_COLUMNS)
        return self.ws.table("model_input", build)

    # Splits -----------------------------------------------------------------------
    @cached_property
    def holdout(self) -> DataFrame:
        """model_input with ``split`` 'dev' or 'validation', and the sample that it comes from."""
        p, seed = self.holdout_params
        return self.ws.table("holdout_split", lambda: sampling.covered_holdout(
            self.model_input, p, seed, "validation", "dev"), partition_by=["split"], values=["dev", "validation"])

    @cached_property
    def splits(self) -> DataFrame:
        """model_input with ``split`` 'train', 'test' or 'validation'.

        Only train and test are written; validation rows are read from the hold-out
        stage's own partition instead of being copied."""
        p, seed = self.inner_params

        def build():
            dev = self.split("dev")
            return sampling.covered_holdout(dev, p, seed, "test", "train").drop("stratum", "in_sample")
        inner = self.ws.table("model_splits", build, partition_by=["split"], values=["train", "test"])
        return inner.unionByName(self.holdout.where(F.col("split") == "validation").select(*inner.columns))

    def split(self, name: str) -> DataFrame:
        source = self.holdout if name == "dev" else self.splits
        return source.where(F.col("split") == name).select(*relational.MODEL_COLUMNS)

    @property
    def dev(self) -> DataFrame:
        return self.split("dev")

    @property
    def validation(self) -> DataFrame:
        return self.split("validation")

    @property
    def train(self) -> DataFrame:
        return self.split("train")

    @property
    def test(self) -> DataFrame:
        return self.split("test")

    # Models -----------------------------------------------------------------------
    def _store(self, prefix: str):
        return lambda name, df: self.ws.table(f"{prefix}/{name}", lambda: df)

    @property
    def nested_grid(self) -> bool:
        """Whether the whole lambda grid fits in the slots of one nested fit."""
        return len(self.lambdas) + 1 <= MAX_SLOTS

    @cached_property
    def nested(self) -> effects.NestedFit | None:
        """One fit over dev: inner model on train (slot 0 unregularized, slots 1.. the
        regularized model per lambda), outer model on all of dev (one slot per lambda)."""
        if not self.nested_grid:
            return None
        dev = self.splits.where(F.col("split").isin("train", "test"))
        return effects.fit_nested(dev, F.col("split") == F.lit("train"), effects.REGULARIZED_EFFECTS,
                                  [0.0, *self.lambdas], self.lambdas, store=self._store("fit_nested"),
                                  inner_overrides={0: {"release": "sum"}})

    @cached_property
    def tuned(self) -> BiasModel:
        """The fit on train: slot 0 is the unregularized model (plain means), slots 1..
        the regularized model at each lambda of the grid (when the grid fits)."""
        if self.nested is not None:
            return self.nested.inner()
        return effects.fit(self.train, effects.REGULARIZED_EFFECTS, [0.0], store=self._store("fit_train"),
                           overrides={0: {"release": "sum"}})

    @cached_property
    def unregularized(self) -> BiasModel:
        """The unregularized model alone."""
        return self.tuned if len(self.tuned.lams) == 1 else self.tuned.at([0], self._store("fit_unregularized"))

    @cached_property
    def test_scores(self) -> DataFrame:
        """Test RMSE of every unregularized prefix and of every lambda, in one pass."""
        def build():
            model = self.tuned
            if len(model.lams) > 1:
                return effects.score_table(model, self.test, prefix_slot=0,
                                           sweep_slots=range(1, len(model.lams)))
            parts = [effects.score_table(model, self.test, prefix_slot=0)]
            for start in range(0, len(self.lambdas), MAX_SLOTS):
                chunk = self.regularized(self.lambdas[start:start + MAX_SLOTS])
                parts.append(effects.score_table(chunk, self.test, sweep_slots=range(len(chunk.lams))))
            return relational.union_rows(*parts)
        return self.ws.table("test_scores", build)

    @property
    def prefix_scores(self) -> DataFrame:
        """Test RMSE of the mean alone and of each added effect (steps 1 to 6)."""
        return self.test_scores.where(F.col("kind") == "prefix").select(
            "step", "rmse", "rmse_zero", "n_unscored", "n")

    def regularized(self, lams: list[float], on: str = "train") -> BiasModel:
        digest = hashlib.sha1(repr([float(v) for v in lams]).encode()).hexdigest()[:8]
        return effects.fit(self.split(on), effects.REGULARIZED_EFFECTS, lams,
                           store=self._store(f"fit_regularized_{on}_{digest}"))

    @property
    def sweep(self) -> DataFrame:
        """(lam, rmse, n_unscored, n) of the regularized model on test for each lambda."""
        return self.test_scores.where(F.col("kind") == "sweep").select(
            "lam", "rmse", "rmse_zero", "n_unscored", "n")

    @cached_property
    def best(self) -> tuple[float, float] | None:
        row = (self.sweep.where(F.col(self.error).isNotNull())
               .orderBy(self.error, "lam").limit(1).first())
        return None if row is None else (row["lam"], row[self.error])

    def fitted_on_dev(self, lam: float) -> BiasModel:
        """The regularized model fitted on all of dev at one lambda.

        A slot of the nested fit is stored on its own, so that joins see how small its tables are."""
        if self.nested is not None and lam in self.lambdas:
            model, store = self.nested.outer(self.lambdas.index(lam)), self._store(f"fit_dev_{lam}")
            return replace(model, tables=[store(e.name, t) for e, t in zip(model.effects, model.tables)])
        return self.regularized([lam], on="dev")

    @cached_property
    def final_model(self) -> BiasModel | None:
        """The regularized model fitted on all of dev at the best lambda."""
        return None if self.best is None else self.fitted_on_dev(self.best[0])

    @cached_property
    def final_scores(self) -> DataFrame | None:
        """(lam, rmse, rmse_zero, n_unscored, n) of the final model on validation."""
        if self.final_model is None:
            return None
        return self.ws.table("final_scores", lambda: effects.score_table(
            self.final_model, self.validation, sweep_slots=[0]).drop("kind", "step"))


class DeliveredAnalysis(Analysis):
    """The same analysis of delivered text alone: ratings and movies both come from archive lines.

    Deliveries hold ratings of movies that they do not list, and few ratings of some keys, so the
    best lambda is the one with the least error when the effects of unseen keys count as 0.
    """

    def __init__(self, spark: SparkSession, lines: DataFrame, workspace: Workspace, **params):
        super().__init__(spark, workspace.root, workspace, **params)
        self.lines = lines
        self.error = "rmse_zero"

    @cached_property
    def quarantine(self) -> DataFrame:
        """Lines that yield no valid row, with the reason."""
        return self.ws.table("archive_quarantine", lambda: archives.archive_quarantine(self.lines))

    @cached_property
    def current(self) -> DataFrame:
        return self.ws.table("current_ratings", lambda: cleaning.latest_ratings(archives.load_archive_ratings(self.lines)))

    @property
    def latest(self) -> DataFrame:
        return self.current

    def movies(self) -> DataFrame:
        return self.ws.table("archive_movies", lambda: archives.archive_movie_winners(self.lines))
