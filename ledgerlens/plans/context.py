"""Shared building blocks of the jobs over one data folder.

A `LoadContext` builds, lazily and once, the frames most jobs start from:
the upload dimension, feed rows of loaded uploads, typed facts and the
rule-flagged rows. Nothing is computed until a job runs an action.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dictionaries import DRY_RUN_ROWS
from ledgerlens.operators import facts as FX
from ledgerlens.operators.positions import first_n
from ledgerlens.operators.rules import evaluate_rules, learned_city_country
from ledgerlens.session import compile_large_rows
from ledgerlens.sources.tables import Tables


class LoadContext:
    def __init__(self, spark: SparkSession, data_dir: str, run_ts: dt.datetime = FX.DEFAULT_RUN_TS):
        compile_large_rows(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.run_ts = run_ts
        self.tables = Tables(spark, data_dir)

    @property
    def feed(self) -> DataFrame:
        return self.tables.txn_feed

    @cached_property
    def uploads(self) -> DataFrame:
        """Upload dimension (one row per upload, broadcast-ready)."""
        return FX.upload_dimension(self.tables.uploads, self.tables.upload_headers, self.feed)

    @cached_property
    def owners(self) -> DataFrame:
        return FX.owner_candidates(self.tables.tenant_users)

    @property
    def rows(self) -> DataFrame:
        """All feed rows with upload attributes (unknown uploads keep nulls)."""
        return FX.attach_uploads(self.feed, self.uploads, self.owners)

    @property
    def audited(self) -> DataFrame:
        """Feed rows that the raw audit holds: all rows of loaded uploads, the first 50,000 of failed ones."""
        rows = self.feed.join(self.uploads.select("upload_id", "dry_run", "upload_ok"), "upload_id").filter("not dry_run")
        kept = rows.filter("upload_ok").unionByName(first_n(rows.filter("not upload_ok"), DRY_RUN_ROWS))
        return kept.drop("dry_run", "upload_ok")

    @property
    def loaded(self) -> DataFrame:
        """Raw feed rows of loaded uploads (not dry run, headers complete)."""
        return self.rows.filter(F.col("loaded"))

    @property
    def typed(self) -> DataFrame:
        """Typed facts of every loaded upload."""
        return FX.typed_facts(self.loaded, self.run_ts)

    @cached_property
    def learned(self) -> DataFrame:
        """City map learned from every feed row."""
        return learned_city_country(self.feed)

    @cached_property
    def flagged(self) -> DataFrame:
        """Loaded raw rows with rule flags; duplicates across all uploads of a tenant."""
        return evaluate_rules(self.loaded, self.tables.stored_txn_ids, self.learned)

    @property
    def facts(self) -> DataFrame:
        """Typed facts with their issue and severity lists."""
        f = self.flagged
        return FX.select_typed(f, self.run_ts, "issues", "severity", "is_issue")

    @property
    def clean(self) -> DataFrame:
        return self.facts.filter(~F.col("is_issue"))

    @property
    def issue(self) -> DataFrame:
        return self.facts.filter(F.col("is_issue"))

    def scope(self, name: str) -> DataFrame:
        """Facts of a scope: 'clean', 'issues' or 'all'."""
        if name == "clean":
            return self.clean
        if name == "issues":
            return self.issue
        if name == "all":
            return self.facts
        raise ValueError(f"unknown scope {name!r}")
