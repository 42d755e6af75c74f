"""Shared inputs of the jobs: one folder of tables, read once per job."""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from .. import config
from ..operators.current import CURRENT_COLUMNS, add_keys, current_invoices, latest_versions, scoring_rows, training_rows
from ..operators.features import add_features
from ..operators.forest import Forest, forest_from_tables
from ..operators.lookups import Lookups
from ..session import persist
from ..sources.tables import read_table

# What features and lookups are made from.
FEATURE_INPUTS = ("invoice_id", "vendor_key", "category_key", "amount_czk", "issued_on", "due_on", "po_number")


class Workspace:
    """Lazily built views over a folder of invoice tables.

    ``current`` is the merged current invoice table (``merged`` is the same, not cached); ``training`` and
    ``scoring`` split it at ``split``; ``lookups`` are fitted on ``training``.
    ``current_path`` names a stored current table (for example the one kept up
    to date by the incremental load); when given it is read instead of merging
    all deliveries again.
    """

    def __init__(self, spark: SparkSession, folder: str, split: _dt.date = config.SPLIT_DATE,
                 current_path: str | None = None):
        self.spark = spark
        self.folder = folder
        self.split = split
        self.current_path = current_path

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def invoices(self) -> DataFrame:
        return self.table("invoices")

    @cached_property
    def holidays(self) -> DataFrame:
        return self.table("holidays")

    @property
    def merged(self) -> DataFrame:
        """The current table for jobs that read it once; only the columns they use are merged."""
        if self.current_path is not None:
            return self.spark.read.parquet(self.current_path).select(*CURRENT_COLUMNS)
        return current_invoices(self.invoices)

    @cached_property
    def current(self) -> DataFrame:
        """The current table for jobs that read it several times: cached, unless it is read from a stored one."""
        return persist(self.merged) if self.current_path is None else self.merged

    @cached_property
    def training(self) -> DataFrame:
        return training_rows(self.current, self.split)

    @cached_property
    def scoring(self) -> DataFrame:
        return scoring_rows(self.current, self.split)

    @cached_property
    def lookups(self) -> Lookups:
        return Lookups.fit(self.training)

    def newest_forest(self, n_features: int | None = None) -> Forest:
        return forest_from_tables(self.table("model_versions"), self.table("forest_nodes"), n_features=n_features)

    def scoring_features(self, features=config.FEATURES) -> DataFrame:
        """Scoring rows with the requested features (training lookups frozen)."""
        return add_features(self.scoring, self.lookups, self.holidays, features)

    def training_features(self, features=config.FEATURES, rounded_round_sum: bool = True) -> DataFrame:
        return add_features(self.training, self.lookups, self.holidays, features, rounded_round_sum)

    def with_training(self, training: DataFrame, split: _dt.date) -> Workspace:
        """The same tables with other training rows, on which lookups are fitted anew."""
        other = Workspace(self.spark, self.folder, split, self.current_path)
        other.__dict__ |= {"current": self.current, "training": training}
        return other

    def for_training(self) -> Workspace:
        """The same tables for a job that reads training rows only: just these are cached, with the columns of features."""
        other = Workspace(self.spark, self.folder, self.split, self.current_path)
        if self.current_path is None:
            rows = add_keys(training_rows(latest_versions(self.invoices, "po_number"), self.split))
            other.__dict__["training"] = persist(rows.select(*FEATURE_INPUTS))
        return other

    def release_lookups(self) -> None:
        """Drop the cached lookups."""
        if "lookups" in self.__dict__:
            lk = self.__dict__.pop("lookups")
            for df in (lk.vendor_frequency, lk.category_stats, lk.category_index):
                df.unpersist()

    def release(self) -> None:
        """Drop the cached current table and lookups (call once the job's results are written)."""
        if "current" in self.__dict__:
            self.__dict__.pop("current").unpersist()
        self.release_lookups()
        for name in ("training", "scoring"):
            self.__dict__.pop(name, None)
