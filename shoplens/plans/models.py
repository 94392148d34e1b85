"""Predictive models with Spark ML: cancellation risk, purchase propensity and returning buyers.

All split examples by a stable hash-free rule on their id (id mod 5 = 0 is
held out), train a pipeline on the training part only, save the fitted
pipeline, and score the held-out part.  Features are built with DataFrame
aggregations, and training and scoring run on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.ages import age_years
from shoplens.functions.dates import utc_day
from shoplens.functions.pricing import gross_amount
from shoplens.session import job_folder, stored
from shoplens.sources.tables import ShopTables, open_tables

HOLDOUT_MOD = 5
# Rows of one task, on average, when features of users are counted.
TASK_ROWS = 250_000


def _is_holdout(id_col: str):
    return F.pmod(F.col(id_col), F.lit(HOLDOUT_MOD)) == 0


def _probability(prob_col: str = "probability"):
    from pyspark.ml.functions import vector_to_array
    return vector_to_array(F.col(prob_col))[1]


def by_user(rows: DataFrame, **values: Column) -> DataFrame:
    """``rows`` with a flag for each of ``values``: 1 once for each different value of a user, else 0; NULL is none.

    The sum of a flag is a count of distinct values.  All rows of a user are in
    one task, and there are as many tasks as keep them small; Spark would choose
    their size by that of the rows on disk, which the memory to count them exceeds.
    """
    rows = rows.repartition(1 + rows.count() // TASK_ROWS, "user_id").withColumns(values)
    first = lambda name: F.row_number().over(Window.partitionBy("user_id", name).orderBy(name)) == 1
    return rows.withColumns({name: (F.col(name).isNotNull() & first(name)).cast("double") for name in values})


def cancellation_examples(t) -> DataFrame:
    """Placed and cancelled order rows with features from the row, its product and offer."""
    rows = t.orders.filter(F.col("status").isin("placed", "cancelled"))
    products = t.products.select(F.col("id").alias("product_id"), "category", "price")
    offers = t.offers.select(F.col("id").alias("offer_id"), "offer_name")
    ex = rows.join(products, "product_id", "left").join(offers, "offer_id", "left")
    gross = gross_amount(F.col("quantity"), F.col("price")).cast("double")
    return ex.select(
        "order_id", "product_id",
        (F.col("status") == F.lit("cancelled")).cast("double").alias("label"),
        F.coalesce(F.col("offer_name"),
                   F.when(F.col("offer_id").isNull(), F.lit("none")).otherwise(F.lit("unknown"))).alias("offer"),
        F.coalesce(F.col("category"), F.lit("unknown")).alias("category"),
        F.coalesce(F.col("quantity").cast("double"), F.lit(0.0)).alias("quantity"),
        F.col("quantity").isNull().cast("double").alias("quantity_missing"),
        F.log1p(F.greatest(F.coalesce(F.col("price").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_price"),
        F.log1p(F.greatest(F.coalesce(gross, F.lit(0.0)), F.lit(0.0))).alias("log_gross"),
        F.col("campaign_id").isNotNull().cast("double").alias("has_campaign"),
        F.col("user_id").isNull().cast("double").alias("anonymous"),
        F.coalesce(F.month("date"), F.lit(0)).cast("string").alias("month"),
    )


def train_cancellation_model(examples: DataFrame, model_dir: str):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    cats = ["offer", "category", "month"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                                handleInvalid="keep"))
    nums = ["quantity", "quantity_missing", "log_price", "log_gross", "has_campaign", "anonymous"]
    stages.append(VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + nums, outputCol="features"))
    stages.append(LogisticRegression(maxIter=50, regParam=0.001))
    model = Pipeline(stages=stages).fit(examples.filter(~_is_holdout("order_id")))
    model.write().save(model_dir)
    return model


def write_cancellation_risk_model(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Train on training rows, save the model under ``output_dir``, score the holdout rows."""
    examples = cancellation_examples(open_tables(spark, data_dir))
    model = train_cancellation_model(examples, f"{output_dir.rstrip('/')}/model")
    scored = model.transform(examples.filter(_is_holdout("order_id")))
    return scored.select("order_id", "product_id", _probability().alias("cancel_probability"))


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation probability of held-out placed or cancelled order lines."""
    return write_cancellation_risk_model(spark, data_dir, job_folder(spark, "cancellation_risk_model"))


# Browsing action types counted as features; order rows are never used.
BROWSING_TYPES = ("website_visit", "click", "add_to_cart", "search", "wishlist")


def propensity_examples(t) -> DataFrame:
    """One row per non-NULL user with a visit: label (has an order row) and browsing features."""
    typ = F.col("action_type")
    is_order = typ == F.lit("order")
    browse = ~is_order
    acts = by_user(t.actions.filter(F.col("user_id").isNotNull()), new_product=F.when(browse, F.col("product_id")),
                   new_day=F.when(browse, utc_day("action_timestamp")))
    per_user = acts.groupBy("user_id").agg(
        F.max(is_order.cast("double")).alias("label"),
        F.count_if(typ == F.lit("website_visit")).alias("_visits"),
        *[F.count_if(typ == F.lit(a)).cast("double").alias(f"n_{a}") for a in BROWSING_TYPES],
        F.count_if(browse & ~typ.isin(*BROWSING_TYPES)).cast("double").alias("n_other"),
        F.sum("new_product").alias("n_products"), F.sum("new_day").alias("n_days"),
        F.count_if(browse & F.col("campaign_id").isNotNull()).cast("double").alias("n_campaign"),
    ).filter(F.col("_visits") > 0)
    shoppers = t.shoppers.select(F.col("id").alias("user_id"), "gender",
                                 age_years("date_of_birth").alias("_age"))
    ex = per_user.join(shoppers, "user_id", "left")
    feats = [F.log1p(F.col(f"n_{a}")).alias(f"log_{a}") for a in BROWSING_TYPES]
    feats += [F.log1p(F.col(c)).alias(f"log_{c[2:]}") for c in ("n_other", "n_products", "n_days", "n_campaign")]
    cart_ratio = (F.col("n_add_to_cart") / F.greatest(F.col("n_website_visit"), F.lit(1.0))).alias("cart_ratio")
    return ex.select(
        "user_id", "label", *feats, cart_ratio,
        F.coalesce(F.col("gender"), F.lit("unknown")).alias("gender"),
        F.coalesce(F.col("_age").cast("double"), F.lit(0.0)).alias("age"),
        F.col("_age").isNull().cast("double").alias("age_missing"))


def train_propensity_model(examples: DataFrame, model_dir: str):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import StringIndexer, VectorAssembler

    nums = [c for c in examples.columns if c.startswith("log_")] + ["cart_ratio", "age", "age_missing"]
    stages = [StringIndexer(inputCol="gender", outputCol="gender_ix", handleInvalid="keep"),
              VectorAssembler(inputCols=nums + ["gender_ix"], outputCol="features"),
              GBTClassifier(maxIter=40, maxDepth=4, seed=11)]
    model = Pipeline(stages=stages).fit(examples.filter(~_is_holdout("user_id")))
    model.write().save(model_dir)
    return model


def write_purchase_propensity_model(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    examples = stored(propensity_examples(open_tables(spark, data_dir)), "propensity-examples")
    model = train_propensity_model(examples, f"{output_dir.rstrip('/')}/model")
    scored = model.transform(examples.filter(_is_holdout("user_id")))
    return scored.select("user_id", _probability().alias("order_probability"))


def purchase_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordering probability of held-out visitors, learned from browsing behaviour only."""
    return write_purchase_propensity_model(spark, data_dir, job_folder(spark, "purchase_propensity_model"))


# Last day that a return prediction may look at, and the last day of the quarter it is about.
RETURN_CUTOFF, RETURN_END = dt.date(2024, 6, 30), dt.date(2024, 9, 30)


def return_examples(t: ShopTables, cutoff: dt.date = RETURN_CUTOFF, end: dt.date = RETURN_END) -> DataFrame:
    """One row per buyer up to ``cutoff``: label (has a placed row after it, up to ``end``) and features known by then.

    Features come from order rows dated, actions received and accounts opened
    by the end of ``cutoff`` (UTC).
    """
    until, placed = F.lit(cutoff), F.col("status") == F.lit("placed")
    past = F.col("date") <= until
    recent = lambda column, days: F.datediff(until, column) < days
    bought = lambda when: F.when(placed & past & when, F.col("order_id"))
    orders = (by_user(t.orders.filter(F.col("user_id").isNotNull() & (F.col("date") <= F.lit(end))), n_orders=bought(F.lit(True)),
                      **{f"n_orders_{days}": bought(recent("date", days)) for days in (90, 365)})
              .groupBy("user_id").agg(
                  F.count_if(placed & past).alias("_bought"), F.max((placed & ~past).cast("double")).alias("label"),
                  F.datediff(until, F.max(F.when(placed & past, F.col("date")))).cast("double").alias("days_since"),
                  F.datediff(until, F.min(F.when(placed & past, F.col("date")))).cast("double").alias("days_known"),
                  F.sum("n_orders").alias("n_orders"),
                  F.count_if(past & ~placed).cast("double").alias("n_lost_rows"),
                  *[F.sum(f"n_orders_{days}").alias(f"n_orders_{days}") for days in (90, 365)])
              .filter("_bought > 0"))
    day = utc_day("received_at")
    actions = (t.actions.filter(F.col("user_id").isNotNull() & (day <= until)).groupBy("user_id").agg(
        F.count(F.lit(1)).cast("double").alias("n_actions"), F.count_if(recent(day, 90)).cast("double").alias("n_actions_90"),
        F.count_if((F.col("action_type") == F.lit("add_to_cart")) & recent(day, 90)).cast("double").alias("n_carts_90"),
        F.datediff(until, F.max(day)).cast("double").alias("days_since_action")))
    shoppers = t.shoppers.filter(utc_day("signup_ts") <= until).select(
        F.col("id").alias("user_id"), age_years("date_of_birth", cutoff).cast("double").alias("age"),
        F.datediff(until, utc_day("signup_ts")).cast("double").alias("days_signed_up"))
    joined = orders.join(actions, "user_id", "left").join(shoppers, "user_id", "left")
    features = [c for c in joined.columns if c not in ("user_id", "label", "_bought")]
    return joined.select("user_id", "label", *[F.coalesce(c, F.lit(-1.0)).alias(c) for c in features])


def write_buyer_return_model(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Train on training buyers, save the model under ``output_dir``, score the held-out buyers."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler

    examples = stored(return_examples(open_tables(spark, data_dir)), "return-examples")
    stages = [VectorAssembler(inputCols=examples.columns[2:], outputCol="features"),
              GBTClassifier(maxIter=30, maxDepth=3, stepSize=0.1, subsamplingRate=0.8, seed=5)]
    model = Pipeline(stages=stages).fit(examples.filter(~_is_holdout("user_id")))
    model.write().save(f"{output_dir.rstrip('/')}/model")
    return model.transform(examples.filter(_is_holdout("user_id"))).select("user_id", _probability().alias("return_probability"))


def buyer_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that held-out buyers order again in the quarter after the cutoff."""
    return write_buyer_return_model(spark, data_dir, job_folder(spark, "buyer_return_model"))


def roc_auc(scored: DataFrame, score: str, label: str) -> float:
    """Area under the ROC curve with ties counted half (rank-sum form, computed in Spark)."""
    from pyspark.sql import Window
    by_score = scored.groupBy(score).agg(F.count_if(F.col(label) == 1).alias("_pos"),
                                         F.count_if(F.col(label) == 0).alias("_neg"))
    w = Window.orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    ranked = by_score.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(w), F.lit(0)))
    r = ranked.agg(F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2)).alias("_num"),
                   F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n")).first()
    return float(r["_num"]) / (r["_p"] * r["_n"]) if r["_p"] and r["_n"] else float("nan")
