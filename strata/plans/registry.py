"""The customer registry: a customer dimension whose keys never change.

``dim_customers`` is numbered anew by every load. Here a customer gets a key
when first seen and keeps it, while newer values overwrite older ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.windows import assign_surrogate_keys
from strata.plans import gold
from strata.plans.warehouse import Warehouse, _timed_load, read_table

TABLE = "customer_registry"
_VALUES = [c for c in gold.CUSTOMER_COLUMNS if c != "customer_id"]
COLUMNS = ("customer_key", *gold.CUSTOMER_COLUMNS, "first_load")


def one_per_customer(rows: DataFrame) -> DataFrame:
    """One whole row of each customer id; of several, the greatest in column order."""
    picked = F.max(F.struct(*_VALUES)).alias("row")
    return (rows.where("customer_id is not null").groupBy("customer_id").agg(picked)
            .select("customer_id", "row.*"))


def registered_customers(known: DataFrame | None, rows: DataFrame, load: int) -> DataFrame:
    """The registry after a load.

    ``known`` is the registry before it (None: the first load) and ``rows`` are
    the customers delivered. Known customers keep their key and take the new
    values; those not delivered stay as they are. New ones are numbered from the
    highest key on, without gaps, and carry ``load`` as their ``first_load``.
    """
    newest = one_per_customer(rows)
    order = [F.col(c).asc_nulls_first() for c in gold.CUSTOMER_COLUMNS]
    if known is None:
        return assign_surrogate_keys(newest, "customer_key", order).withColumn(
            "first_load", F.lit(load)).select(*COLUMNS)
    highest = known.agg(F.max("customer_key")).first()[0] or 0
    added = assign_surrogate_keys(newest.join(known, "customer_id", "left_anti"), "customer_key",
                                  order)
    added = added.withColumns({"customer_key": F.col("customer_key") + highest,
                               "first_load": F.lit(load)})
    fresh = newest.select("customer_id", F.struct(*_VALUES).alias("new"))
    kept = known.join(fresh, "customer_id", "left").select("customer_key", "customer_id", *(
        F.when(F.col("new").isNull(), F.col(c)).otherwise(F.col(f"new.{c}")).alias(c)
        for c in _VALUES), "first_load")
    return kept.unionByName(added).select(*COLUMNS)


def load_registry(wh: Warehouse, rows: DataFrame, load: int, run_id: str) -> int:
    """Store the registry after a load as a new version; the old one stays readable until then."""
    known = read_table(wh, "gold", TABLE) if ("gold", TABLE) in wh.locations else None
    return _timed_load(wh, run_id, "gold", TABLE, 1,
                       lambda: registered_customers(known, rows, load))
