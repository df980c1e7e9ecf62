"""What the sales lines say about customers and products: baskets, scores, forecasts.

All functions take clean sales lines (``silver_crm_sales_details``).
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.windows import count_smaller

ORDERS_IN_TASK = 100_000  # orders for each task that pairs products; bounds a task's memory


def products_bought_together(sales: DataFrame, min_orders: int = 10) -> DataFrame:
    """Pairs of products that at least ``min_orders`` orders hold, in both directions.

    Products in fewer orders are left out before any pair is built. The largest
    ``min_orders - 1`` orders build no pairs either: whatever they have in common
    with no other order is too rare, so it is enough to look up the other orders'
    pairs in them. One huge order thus costs no more than its length.
    """
    lines = sales.where("sls_ord_num is not null and sls_prd_key is not null")
    held = lines.select(F.col("sls_ord_num").alias("o"), F.col("sls_prd_key").alias("p")).distinct()
    orders = held.select("o").distinct().count()
    counts = held.groupBy("p").agg(F.count("*").alias("n")).where(F.col("n") >= min_orders)
    tasks = 1 + orders // ORDERS_IN_TASK
    items = held.join(counts, "p", "left_semi").repartition(tasks, "o")
    largest = F.broadcast(items.groupBy("o").count().orderBy(F.desc("count"), "o")
                          .limit(max(min_orders - 1, 0)).select("o"))

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("o", F.col("p").alias(name))

    others, few = items.join(largest, "o", "left_anti"), items.join(largest, "o", "left_semi")
    pairs = (side(others, "a").join(side(others, "b"), "o").where("a < b")
             .repartition(tasks, "a", "b").groupBy("a", "b").agg(F.count("*").alias("n")))
    more = (pairs.select("a", "b").join(side(few, "a"), "a").join(side(few, "b"), ["b", "o"])
            .groupBy("a", "b").agg(F.count("*").alias("n")))
    together = (pairs.unionByName(more).repartition(tasks, "a", "b")
                .groupBy("a", "b").agg(F.sum("n").alias("together"))
                .where(F.col("together") >= min_orders))
    both = together.unionByName(together.select(F.col("b").alias("a"), F.col("a").alias("b"),
                                                "together"))
    n_a, n_b = (counts.select(F.col("p").alias(c), F.col("n").alias(f"n_{c}")) for c in "ab")
    n = F.col("together").cast("double")
    return both.join(n_a, "a").join(n_b, "b").select(
        F.col("a").alias("product_number"), F.col("b").alias("with_product"),
        F.col("together").alias("orders_together"), (n / orders).alias("support"),
        (n / F.col("n_a")).alias("confidence"),
        (n * orders / (F.col("n_a") * F.col("n_b"))).alias("lift"))


def customer_rfm_scores(sales: DataFrame, as_of: datetime) -> DataFrame:
    """Recency, frequency and amount of each customer, scored from 1 to 5 (best).

    A score tells which fifth of all customers does worse; equal values score
    equally. The order of all customers is found without a single-task window.
    """
    dated = sales.where("sls_cust_id is not null and sls_order_dt is not null")
    found = dated.groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        F.date_diff(F.lit(as_of.date()), F.max("sls_order_dt")).alias("recency_days"),
        F.countDistinct("sls_ord_num").alias("orders"),
        F.sum(F.coalesce("sls_sales", F.lit(0))).alias("total_sales"))
    total = found.count()
    for score, worse in (("recency_score", -F.col("recency_days")),
                         ("frequency_score", F.col("orders")),
                         ("sales_score", F.col("total_sales"))):
        ranks = count_smaller(found.select(worse.alias("__order")), "__order", "__below")
        found = found.join(ranks, worse == F.col("__order")).withColumn(
            score, (1 + F.floor(5 * F.col("__below") / total)).cast("int")).drop("__order",
                                                                                 "__below")
    return found


WINDOWS = 12  # three-month windows, so three years, that a forecast looks back


def forecast_total(windows: list[int]) -> float:
    """Next window's demand, from that of the last twelve, latest first.

    A straight line through the yearly sums gives the trend, and the season is how
    far the same windows of past years lay off it. Of that, the part that chance
    may explain is left out (James-Stein). Without three years of demand, the
    mean of the last four windows is taken.
    """
    years = [sum(windows[i:i + 4]) for i in (0, 4, 8)]
    if min(years) <= 0:
        return max(0.0, years[0] / 4)
    middle, slope = sum(years) / 12, (years[0] - years[2]) / 32

    def line(window: int) -> float:
        return middle + slope * (6.5 - window)

    usual = sum(map(line, (4, 8, 12)))
    same = sum(windows[3::4])
    season = same / usual - 1 if usual > 0 else 0.0
    # Variance of the season: the lines of these windows came by chance, two units each.
    chance = 2 * max(same, 1) / usual ** 2 if usual > 0 else 0.0
    sure = max(0.0, 1 - chance / season ** 2) if season else 0.0
    return max(0.0, line(0) * (1 + sure * season))


def forecast_product_demand(sales: DataFrame, cutoff: date) -> DataFrame:
    """Units of each product expected in the three months from ``cutoff`` on.

    The demand for all products together shows trend and season; single products
    sell too little to tell these from chance. So the total is forecast, and each
    product gets the share that it had in the last three years, or since it was
    first ordered. Lines from the cutoff on only fill ``actual_quantity``.
    """
    day, start = F.col("sls_order_dt"), F.lit(cutoff)

    def sold(window: int) -> Column:
        """Demand in a three-month window, counted back from the cutoff."""
        inside = (day >= F.add_months(start, -3 * window)) & (
            day < F.add_months(start, 3 - 3 * window))
        return F.coalesce(F.sum(F.when(inside, F.coalesce("sls_quantity", F.lit(0)))), F.lit(0))

    dated = sales.where("sls_prd_key is not null and sls_order_dt is not null")
    past = [sold(i).alias(f"w{i}") for i in range(1, WINDOWS + 1)]
    totals = list(dated.agg(*past).first())
    coming = forecast_total(totals)
    found = (dated.groupBy(F.col("sls_prd_key").alias("product_number"))
             .agg(F.min(day).alias("first"), sold(0).alias("actual_quantity"), *past)
             .where(F.col("first") < start))
    age = F.least(F.ceil(F.months_between(start, "first") / 3), F.lit(WINDOWS)).cast("int")
    known = [sum(totals[:i]) for i in range(1, WINDOWS + 1)]  # all demand since a product's start
    everything = F.element_at(F.array(*map(F.lit, known)), F.greatest(age, F.lit(1)))
    own = sum((F.col(f"w{i}") for i in range(2, WINDOWS + 1)), F.col("w1"))
    share = F.when(everything > 0, F.greatest(own, F.lit(0)) / everything).otherwise(0.0)
    return found.select("product_number", (share * coming).alias("forecast_quantity"),
                        "actual_quantity", F.col("w4").alias("prior_year_quantity"))
