"""One run's view of the warehouse layers, built lazily and at most once.

Jobs that need several layers (checks, reports) take a :class:`Layers`
object.  It is built either from raw extracts, computing silver and gold on
the fly, or from the stored bronze, silver and gold tables of a warehouse,
so the same check code inspects a fresh computation or a published load.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from .. import DEFAULT_AS_OF
from ..sources.raw import raw_sources
from . import gold as G
from .silver import SILVER_BUILDERS


class Layers:
    """Raw (bronze), silver and gold tables of one run."""

    def __init__(self, bronze: Callable[[str], DataFrame], as_of: datetime = DEFAULT_AS_OF,
                 silver: Callable[[str], DataFrame] | None = None,
                 gold: Callable[[str], DataFrame] | None = None):
        self.as_of = as_of
        self._bronze_reader = bronze
        self._silver_reader = silver
        self._gold_reader = gold
        self._bronze: dict[str, DataFrame] = {}
        self._silver: dict[str, DataFrame] = {}
        self._gold: dict[str, DataFrame] = {}

    @classmethod
    def from_sources(cls, spark: SparkSession, source_dir: str,
                     as_of: datetime = DEFAULT_AS_OF) -> Layers:
        """Layers computed from the raw extracts under ``source_dir``."""
        return cls(raw_sources(spark, source_dir).table, as_of)

    def bronze(self, name: str) -> DataFrame:
        if name not in self._bronze:
            self._bronze[name] = self._bronze_reader(name)
        return self._bronze[name]

    def silver(self, name: str) -> DataFrame:
        if name not in self._silver:
            if self._silver_reader is not None:
                self._silver[name] = self._silver_reader(name)
            else:
                self._silver[name] = SILVER_BUILDERS[name](self.bronze(name), self.as_of)
        return self._silver[name]

    def silver_tables(self) -> dict[str, DataFrame]:
        return {name: self.silver(name) for name in SILVER_BUILDERS}

    def gold(self, name: str) -> DataFrame:
        if name not in self._gold:
            if self._gold_reader is not None:
                self._gold[name] = self._gold_reader(name)
            elif name == "dim_customers":
                self._gold[name] = G.dim_customers(*self.customer_rows_inputs())
            elif name == "dim_products":
                self._gold[name] = G.dim_products(self.silver("crm_prd_info"),
                                                  self.silver("erp_px_cat_g1v2"))
            elif name == "fact_sales":
                self._gold[name] = G.fact_sales(self.silver("crm_sales_details"),
                                                self.gold("dim_products"),
                                                self.gold("dim_customers"))
            else:
                raise KeyError(name)
        return self._gold[name]

    def customer_rows_inputs(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return (self.silver("crm_cust_info"), self.silver("erp_cust_az12"),
                self.silver("erp_loc_a101"))


def on_sources(needs: str = "gold") -> Callable:
    """Make a job over :class:`Layers` runnable on a directory of raw extracts.

    ``needs`` names the deepest layer the job reads.  A job that reads only
    the extracts (``"raw"``) computes from them directly.  A job that reads
    ``"silver"`` or ``"gold"`` runs over the stored warehouse of that
    directory, whose tables are built first when missing or stale (see
    :func:`ledgerline.plans.loads.prepared_layers`): a warehouse is loaded
    once and then serves every check and report.

    The returned function takes ``(spark, source_dir, as_of=...)``; the job
    over ready-made layers stays available as its ``over`` attribute.
    """
    if needs not in ("raw", "silver", "gold"):
        raise ValueError(needs)

    def wrap(fn: Callable[[Layers], DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(fn)
        def run(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
            if needs == "raw":
                return fn(Layers.from_sources(spark, source_dir, as_of))
            from .loads import prepared_layers
            return fn(prepared_layers(spark, source_dir, as_of, upto=needs))

        run.over = fn
        run.needs = needs
        return run

    return wrap
