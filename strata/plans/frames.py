"""The warehouse's tables as DataFrames for one run over a folder of extracts.

Silver frames are lazy plans over the raw files; the dimensions are
materialised once (their keys need it) and the fact is a lazy join on top.
Nothing is written to a warehouse; ``strata.plans.warehouse`` does that.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strata.plans import gold
from strata.plans.silver import SILVER_BUILDS
from strata.sources.extracts import read_raw

# The run time used when none is given: fixed, so that rerunning a job over
# the same extracts reproduces the same tables, load stamps included.
DEFAULT_AS_OF = datetime(2026, 6, 30, 0, 0, 0)


class WarehouseFrames:
    """Raw, silver and gold DataFrames of one run, each built once."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self._raw: dict[str, DataFrame] = {}
        self._silver: dict[str, DataFrame] = {}
        self._gold: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            self._raw[table] = read_raw(self.spark, self.data_dir, table)
        return self._raw[table]

    def silver(self, table: str) -> DataFrame:
        if table not in self._silver:
            self._silver[table] = SILVER_BUILDS[table](self.raw(table), self.as_of)
        return self._silver[table]

    def dim_customers(self) -> DataFrame:
        if "dim_customers" not in self._gold:
            self._gold["dim_customers"] = gold.dim_customers(
                self.silver("crm_cust_info"), self.silver("erp_cust_az12"),
                self.silver("erp_loc_a101"))
        return self._gold["dim_customers"]

    def dim_products(self) -> DataFrame:
        if "dim_products" not in self._gold:
            self._gold["dim_products"] = gold.dim_products(
                self.silver("crm_prd_info"), self.silver("erp_px_cat_g1v2"))
        return self._gold["dim_products"]

    def fact_sales(self) -> DataFrame:
        if "fact_sales" not in self._gold:
            self._gold["fact_sales"] = gold.fact_sales(
                self.silver("crm_sales_details"), self.dim_customers(), self.dim_products())
        return self._gold["fact_sales"]

    def fact_with(self, customer_cols=(), product_cols=()) -> DataFrame:
        """The fact with chosen dimension attributes carried through the same
        joins that assign its keys, so analytics need no second join."""
        return gold.fact_lines(self.silver("crm_sales_details"), self.dim_customers(),
                               self.dim_products(), customer_cols, product_cols)
