"""Each customer's risk of lapsing, learned from what earlier customers did next.

A customer is described by the orders up to a cutoff date and lapses by placing none in the days that follow. The
model is fitted on a cutoff one horizon before the date of the scores, where the outcome is already known on that
date, and then applied to the customers as they are on that date. So nothing later can influence a score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpulse.functions.columns import utc_date
from cartpulse.sources.store import TableStore

RECENT_DAYS = (14, 30, 90)


def customer_histories(orders: DataFrame, item_rollup: DataFrame, cutoffs: list[dt.date], horizon: int) -> DataFrame:
    """Per cutoff and customer: what the orders up to the cutoff tell, and whether one followed within the horizon.

    All cutoffs are summed in one pass over the orders. ``orders`` is 0 for customers who came later; ``latest``
    is the customer's last order date in the whole data.
    """
    lines = item_rollup.select("order_id", "items_in_order", "reordered_items_in_order")
    dated = orders.select("order_id", "user_id", utc_date("order_ts").alias("day")).join(lines, "order_id", "left")
    seen = dated.withColumn("cutoff", F.explode(F.array(*map(F.lit, cutoffs))))
    age = F.date_diff("cutoff", "day")
    past = age >= 0
    return seen.groupBy("cutoff", "user_id").agg(
        F.count_if(past).alias("orders"),
        F.min(F.when(past, age)).alias("recency"),
        F.max(F.when(past, age)).alias("age"),
        *[F.count_if(past & (age < days)).alias(f"orders_{days}") for days in RECENT_DAYS],
        F.coalesce(F.sum(F.when(past, F.col("items_in_order"))), F.lit(0)).alias("items"),
        F.coalesce(F.sum(F.when(past, F.col("reordered_items_in_order"))), F.lit(0)).alias("reordered"),
        (F.count_if((age < 0) & (age >= -horizon)) == 0).alias("lapsed"),
        F.max("day").alias("latest"),
    )


def traits() -> list[Column]:
    """The model's inputs: recency alone and against the customer's own pace, loyalty, activity and baskets."""
    recency, orders = F.log1p("recency"), F.col("orders")
    pace = F.when(orders > 1, (F.col("age") - F.col("recency")) / (orders - 1))
    return [
        recency,
        recency * recency,
        F.coalesce(recency - F.log1p(pace), F.lit(0.0)),
        F.coalesce(F.log1p(pace), F.lit(0.0)),
        (orders == 1).cast("double"),
        F.log("orders"),
        *[F.log1p(f"orders_{days}") for days in RECENT_DAYS],
        F.log1p(F.col("items") / orders),
        F.col("reordered") / F.greatest("items", F.lit(1)),
    ]


def churn_risk(
    orders: DataFrame, item_rollup: DataFrame, store: TableStore, as_of: dt.date = dt.date(2025, 11, 30), horizon: int = 30
) -> DataFrame:
    """``risk`` of placing no order within ``horizon`` days after ``as_of``, for everyone who had ordered by then.

    ``lapsed`` tells what happened, NULL while the data doesn't reach the end of the horizon. If nobody had ordered
    one horizon earlier there is nothing to learn from, and the risk is 0.5. The histories are stored, as
    fitting reads them many times; the model itself is a dozen numbers.
    """
    learn = as_of - dt.timedelta(days=horizon)
    store.write("histories", customer_histories(orders, item_rollup, [learn, as_of], horizon), tag=str(as_of))
    histories = store.read("histories")
    known = histories.where("orders > 0").withColumn("traits", F.array(*[t.cast("double") for t in traits()]))
    examples = known.where(F.col("cutoff") == F.lit(learn)).select(F.col("lapsed").cast("double").alias("label"), array_to_vector("traits").alias("features"))
    scored = known.where(F.col("cutoff") == F.lit(as_of))
    n = examples.count()
    if not n:
        risk = F.lit(0.5)
    else:  # the penalty weighs as much as one example, so few of them don't lead to extreme scores
        model = LogisticRegression(regParam=1 / n, maxIter=200, tol=1e-9).fit(examples)
        weighted = F.zip_with("traits", F.lit(model.coefficients.toArray().tolist()), lambda x, w: x * w)
        risk = 1 / (1 + F.exp(-F.aggregate(weighted, F.lit(float(model.intercept)), lambda total, x: total + x)))
    complete = histories.agg(F.max("latest") >= F.lit(as_of + dt.timedelta(days=horizon))).scalar()
    return scored.select("user_id", F.col("recency").alias("days_since_last_order"), risk.alias("risk"), F.when(complete, F.col("lapsed")).alias("lapsed"))
