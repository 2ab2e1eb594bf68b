"""What customers buy: products bought together, recommendations, retention and repurchase.

A purchase is an order line with a positive quantity. Jobs about customers
also need a customer id and a readable invoice date.
"""

from __future__ import annotations

import datetime as _dt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions.timefmt import parse_invoice_date
from tablecraft.operators.fifo import match_first_in_first_out
from tablecraft.operators.ordering import global_row_number, in_order, running
from tablecraft.operators.repeats import both_ways, count_pairs, sorted_codes
from tablecraft.plans.retail import read_invoice_lines
from tablecraft.sources.files import replace_cached_table
from tablecraft.workspace import run_folder


def customer_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases of known customers, with ``bought_at`` as a zone-less time."""
    lines = read_invoice_lines(spark, data_dir).where("customer_id IS NOT NULL AND quantity > 0")
    return lines.withColumn("bought_at", parse_invoice_date("invoice_date")).where("bought_at IS NOT NULL")


def retail_basket_rules(spark: SparkSession, data_dir: str, min_support_percent: int = 1) -> DataFrame:
    """Products bought together in at least ``min_support_percent`` of all baskets, with confidence and lift both ways.

    A basket is the set of products bought on one invoice. A pair can't be
    more frequent than its rarer product, so products below the support are
    dropped before any pairs are formed; what is left is at most 100 /
    ``min_support_percent`` times as many products as an average basket holds.
    """
    lines = read_invoice_lines(spark, data_dir).where("quantity > 0 AND stock_code IS NOT NULL")
    items = lines.select("invoice_no", "stock_code").distinct()
    n_baskets = items.agg(F.countDistinct("invoice_no")).first()[0]
    enough = F.lit(n_baskets * min_support_percent)
    frequent = items.groupBy("stock_code").agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") * 100 >= enough)
    pairs = count_pairs(items.join(frequent.select("stock_code"), "stock_code"), "invoice_no", "stock_code").where(F.col("together") * 100 >= enough)
    rules = both_ways(pairs, "antecedent", "consequent").withColumnRenamed("together", "basket_count")
    of_antecedent = frequent.select(F.col("stock_code").alias("antecedent"), F.col("baskets").alias("with_antecedent"))
    of_consequent = frequent.select(F.col("stock_code").alias("consequent"), F.col("baskets").alias("with_consequent"))
    confidence = F.col("basket_count") / F.col("with_antecedent")
    return rules.join(of_antecedent, "antecedent").join(of_consequent, "consequent").select(
        "antecedent",
        "consequent",
        "basket_count",
        (F.col("basket_count") / F.lit(n_baskets)).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("with_consequent") / F.lit(n_baskets))).alias("lift"),
    )


#: Purchases of the customers whose recommendations a task works out together.
PURCHASES_AT_A_TIME = 200_000


def _best_products(bought: pa.Table, lists: pa.Table, per_customer: int) -> pa.Table:
    """The best ``per_customer`` new products of each customer in ``bought``.

    ``lists`` holds the products ``near`` each one ``bought``; those near null are the most popular ones.
    """
    near = lists.column("near").combine_chunks()
    code, similarity, share = near.flatten().flatten()
    names, codes = sorted_codes(pa.chunked_array([bought.column("stock_code").combine_chunks(), code]).combine_chunks())
    owned, code = codes[: bought.num_rows], codes[bought.num_rows :]
    similarity, share = similarity.to_numpy(), share.to_numpy()
    share_of = np.zeros(len(names))
    share_of[code] = share

    sizes = pc.list_value_length(near).to_numpy().astype(np.int64)
    of, ends = pc.index_in(lists.column("bought").combine_chunks(), value_set=names), np.cumsum(sizes)
    listed = pc.is_valid(of).to_numpy(zero_copy_only=False)
    first, size = np.zeros(len(names), np.int64), np.zeros(len(names), np.int64)
    at = of.drop_null().to_numpy()
    first[at], size[at] = (ends - sizes)[listed], sizes[listed]
    popular = np.flatnonzero(np.repeat(~listed, sizes))
    popular = code[popular[np.lexsort((code[popular], -share[popular]))]]

    customers = bought.column("customer_id").combine_chunks().dictionary_encode(null_encoding="encode")
    customer = customers.indices.to_numpy()
    order = np.lexsort((owned, customer))
    has = np.zeros(len(names), bool)
    found, scores = [], []
    for own in np.split(owned[order], np.flatnonzero(np.diff(customer[order])) + 1):
        n = size[own]
        rows = np.arange(n.sum()) + np.repeat(first[own] - (np.cumsum(n) - n), n)
        candidates, which = np.unique(np.concatenate([code[rows], popular[: len(own) + per_customer]]), return_inverse=True)
        score = np.bincount(which[: len(rows)], similarity[rows], len(candidates)) + share_of[candidates]
        has[own] = True
        new = ~has[candidates]
        has[own] = False
        # Sums that differ only by the order of their terms are ties.
        candidates, score = candidates[new], score[new].round(12)
        if len(score) > per_customer:
            good = score >= np.partition(score, -per_customer)[-per_customer]
            candidates, score = candidates[good], score[good]
        best = np.argsort(-score, kind="stable")[:per_customer]
        found.append(candidates[best])
        scores.append(score[best])
    n = np.array([len(f) for f in found])
    rank = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + 1
    who = customers.dictionary.take(pa.array(np.repeat(np.arange(len(n)), n)))
    return pa.table({"customer_id": who, "rank": rank.astype(np.int32), "stock_code": names.take(pa.array(np.concatenate(found))), "score": np.concatenate(scores)})


def recommend_products(bought: DataFrame, per_customer: int = 10, neighbours: int = 50, min_customers: int = 3) -> DataFrame:
    """The best ``per_customer`` products that each customer has not bought, from distinct (customer_id, stock_code).

    A product's score is its share of all customers plus its similarity
    (cosine over customers) to each product that the customer has bought, as
    far as it is among that product's closest ``neighbours``. Similarities
    come from products with at least ``min_customers`` customers.

    Only products with a chance are scored: neighbours of what was bought, and
    the most popular products, one for each product bought and
    ``per_customer`` more, so that enough remain once those bought are left
    out. That is a fixed number per purchase, whatever the number of products.
    Customers are dealt to blocks, and the lists of near products come to
    each block once, so candidates are added up where they arise. Ties go to
    the first code in text order.
    """
    n_customers, n_purchases = bought.agg(F.countDistinct("customer_id"), F.count(F.lit(1))).first()
    sizes = bought.groupBy("stock_code").agg(F.count(F.lit(1)).alias("customers"))
    by_place = [F.desc("customers"), F.asc("stock_code")]
    popular = global_row_number(sizes, by_place, "place").withColumn("share", F.col("customers") / F.lit(max(n_customers, 1)))

    known = sizes.where(F.col("customers") >= min_customers)
    pairs = count_pairs(bought.join(known.select("stock_code"), "stock_code"), "customer_id", "stock_code")
    for side in ("left", "right"):
        pairs = pairs.join(known.select(F.col("stock_code").alias(side), F.col("customers").alias(f"{side}_customers")), side)
    similarity = F.col("together") / F.sqrt(F.col("left_customers").cast("double") * F.col("right_customers"))
    similar = both_ways(pairs.select("left", "right", similarity.alias("similarity")), "stock_code", "near")
    closest = Window.partitionBy("stock_code").orderBy(F.desc("similarity"), "near")
    similar = similar.withColumn("n", F.row_number().over(closest)).where(F.col("n") <= neighbours)

    shares = popular.select(F.col("stock_code").alias("near"), "share")
    entry = F.struct(F.col("near").alias("code"), "similarity", "share")
    lists = similar.join(shares, "near").groupBy("stock_code").agg(F.collect_list(entry).alias("near"))

    block = F.pmod(F.xxhash64("customer_id"), F.lit(n_purchases // PURCHASES_AT_A_TIME + 1))
    dealt = bought.select(block.alias("block"), "customer_id", "stock_code")
    listed = dealt.select("block", "stock_code").distinct().join(lists, "stock_code").select(F.col("block").alias("for_block"), F.col("stock_code").alias("bought"), "near")
    reach = dealt.groupBy("block", "customer_id").count().groupBy("block").agg((F.max("count") + per_customer).alias("reach"))
    places = reach.select("block", F.explode(F.sequence(F.lit(1).cast("bigint"), "reach")).alias("place"))
    entry = F.struct(F.col("stock_code").alias("code"), F.lit(0.0).alias("similarity"), "share")
    liked = places.join(popular, "place").select("block", F.lit(None).cast("string"), F.array(entry))

    def recommend(purchases: pa.Table, products: pa.Table) -> pa.Table:
        return _best_products(purchases, products, per_customer)

    kind = bought.schema["customer_id"].dataType.simpleString()
    schema = f"customer_id {kind}, rank int, stock_code string, score double"
    return dealt.groupBy("block").cogroup(listed.union(liked).groupBy("for_block")).applyInArrow(recommend, schema)


def retail_product_recommendations(spark: SparkSession, data_dir: str, until: _dt.datetime = _dt.datetime(2023, 11, 1)) -> DataFrame:
    """Ten products for every customer that they had not bought before ``until``, learned from all purchases before it."""
    earlier = customer_purchases(spark, data_dir).where(F.col("bought_at") < F.lit(until).cast("timestamp_ntz"))
    bought = earlier.where("stock_code IS NOT NULL").select("customer_id", "stock_code").distinct()
    path = run_folder(spark, "recommendations") + "/bought"
    bought.write.parquet(path)
    return recommend_products(spark.read.parquet(path))


def retail_monthly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of each starting month that buy in every month after it, up to the latest month of all.

    Purchases shrink to one row per customer and month in each task, so an
    account with very many lines costs no more than others.
    """
    months = customer_purchases(spark, data_dir).select("customer_id", F.trunc("bought_at", "month").alias("month")).distinct()
    cohorts = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = months.join(cohorts, "customer_id").groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = active.where("months_since = 0").select("cohort_month", F.col("active_customers").alias("cohort_size"))
    latest = months.agg(F.max("month").alias("latest"))
    # One row joins each cohort: the latest month of all.
    grid = sizes.join(F.broadcast(latest), F.lit(True)).select(
        "cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), F.months_between("latest", "cohort_month").cast("int"))).alias("months_since")
    )
    return grid.join(active, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers")
    )


BUYING_HABITS = ["days_since_last", "days_since_first", "invoices", "buying_days", "products", "log_spent", "invoices_last_90_days"]


def buying_habits(purchases: DataFrame, cutoff: _dt.datetime, days: int = 90) -> DataFrame:
    """One row per customer with a purchase before ``cutoff``: habits until then, and whether they bought again within ``days``.

    Habits come from rows before the cut-off only; the outcome from those of the ``days`` that follow it.
    """
    at = F.lit(cutoff).cast("timestamp_ntz")
    before = F.col("bought_at") < at
    in_window = (F.col("bought_at") >= at) & (F.col("bought_at") < F.lit(cutoff + _dt.timedelta(days=days)).cast("timestamp_ntz"))
    recent = before & (F.col("bought_at") >= F.lit(cutoff - _dt.timedelta(days=days)).cast("timestamp_ntz"))

    def earlier(column: str) -> F.Column:
        return F.when(before, F.col(column))

    price = F.when(F.col("unit_price") > 0, F.col("unit_price")).otherwise(0.0)
    spent = F.sum(F.when(before & ~F.isnan(price), F.col("quantity") * price).otherwise(0.0))
    return purchases.groupBy("customer_id").agg(
        F.max(in_window).alias("bought_again"),
        F.datediff(F.lit(cutoff.date()), F.max(earlier("bought_at"))).alias("days_since_last"),
        F.datediff(F.lit(cutoff.date()), F.min(earlier("bought_at"))).alias("days_since_first"),
        F.approx_count_distinct(earlier("invoice_no")).alias("invoices"),
        F.approx_count_distinct(F.when(before, F.to_date("bought_at"))).alias("buying_days"),
        F.approx_count_distinct(earlier("stock_code")).alias("products"),
        F.log1p(spent).alias("log_spent"),
        F.approx_count_distinct(F.when(recent, F.col("invoice_no"))).alias("invoices_last_90_days"),
    ).where("days_since_last IS NOT NULL")


def fit_repurchase_model(habits: DataFrame, path: str) -> PipelineModel:
    """A logistic regression of buying again on the habits, saved under ``path`` and loaded from there."""
    stages = [
        VectorAssembler(inputCols=BUYING_HABITS, outputCol="habits"),
        StandardScaler(inputCol="habits", outputCol="features", withMean=True),
        LogisticRegression(labelCol="label", regParam=0.01, probabilityCol="chances"),
    ]
    Pipeline(stages=stages).fit(habits.withColumn("label", F.col("bought_again").cast("double"))).write().save(path)
    return PipelineModel.load(path)


def retail_repurchase_model(
    spark: SparkSession, data_dir: str, learned_at: _dt.datetime = _dt.datetime(2023, 6, 1), scored_at: _dt.datetime = _dt.datetime(2023, 9, 1)
) -> DataFrame:
    """The chance that each customer buys again within 90 days of ``scored_at``, learned from the same question at ``learned_at``.

    Without customers at the earlier date nothing can be learned; every chance is then one half.
    """
    purchases = customer_purchases(spark, data_dir)
    root = run_folder(spark, "repurchase")
    for name, cutoff in (("learned", learned_at), ("scored", scored_at)):
        buying_habits(purchases, cutoff).write.parquet(f"{root}/{name}")
    learned, scored = (spark.read.parquet(f"{root}/{name}") for name in ("learned", "scored"))
    if learned.isEmpty():
        return scored.select("customer_id", "bought_again", F.lit(0.5).alias("probability"))
    model = fit_repurchase_model(learned, f"{root}/model")
    return model.transform(scored).select("customer_id", "bought_again", vector_to_array("chances")[1].alias("probability"))


def retail_returns_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned units traced to the purchases they came from, oldest first, per customer and product.

    Units returned without a purchase before them form rows with a null purchase.
    """
    lines = read_invoice_lines(spark, data_dir).where("customer_id IS NOT NULL AND stock_code IS NOT NULL")
    moves = lines.select("customer_id", "stock_code", parse_invoice_date("invoice_date").alias("at"), F.col("invoice_no").alias("ref"), F.col("quantity").alias("units"))
    matched = match_first_in_first_out(moves.where("at IS NOT NULL"), ["customer_id", "stock_code"])
    return matched.select(
        "customer_id",
        "stock_code",
        F.col("out_at").alias("returned_at"),
        F.col("out_ref").alias("return_invoice"),
        F.col("in_at").alias("bought_at"),
        F.col("in_ref").alias("purchase_invoice"),
        "units",
    )


def retail_product_classes(spark: SparkSession, data_dir: str, name: str = "retail_product_classes") -> DataFrame:
    """Products ranked by revenue and sorted into classes: A up to 80 % of it, B up to 95 %, C the rest.

    The result stays cached under ``name`` for SQL; a new run replaces the
    earlier cache. Prices are rounded to cents, lines without a usable price
    add nothing, and products that brought in nothing are always in class C.
    """
    lines = read_invoice_lines(spark, data_dir).where("stock_code IS NOT NULL")
    usable = ~F.isnan("unit_price") & (F.abs("unit_price") < float("inf"))
    value = F.col("quantity") * F.when(usable, F.col("unit_price")).cast("decimal(17,2)")
    revenues = lines.groupBy("stock_code").agg(F.coalesce(F.sum(value), F.lit(0)).cast("decimal(28,2)").alias("revenue"))
    order = [F.desc("revenue"), F.asc("stock_code")]
    staged = in_order(revenues, order)
    gained = F.greatest("revenue", F.lit(0))
    ranked = running(staged, order, {"rank": (F.sum, F.lit(1)), "so_far": (F.sum, gained)})
    better, total = F.col("so_far") - gained, staged.agg(F.sum(gained)).scalar()
    product_class = F.when((F.col("revenue") > 0) & (better * 100 < total * 80), "A").when((F.col("revenue") > 0) & (better * 100 < total * 95), "B").otherwise("C")
    return replace_cached_table(spark, name, ranked.select("stock_code", "revenue", F.col("rank").cast("bigint").alias("rank"), product_class.alias("class")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

BASKET_RULES_SQL = """
WITH items AS (SELECT DISTINCT invoice_no, stock_code FROM invoice_lines WHERE quantity > 0 AND stock_code IS NOT NULL),
baskets AS (SELECT count(DISTINCT invoice_no) AS total FROM items),
sizes AS (SELECT stock_code, count(*) AS n FROM items GROUP BY ALL),
pairs AS (
  SELECT a.stock_code AS antecedent, b.stock_code AS consequent, count(*)::BIGINT AS basket_count
  FROM items a JOIN items b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code GROUP BY ALL)
SELECT antecedent, consequent, basket_count, basket_count / total AS support, basket_count / a.n AS confidence,
       (basket_count / a.n) / (b.n / total) AS lift
FROM pairs JOIN sizes a ON a.stock_code = antecedent JOIN sizes b ON b.stock_code = consequent, baskets
WHERE basket_count * 100 >= total
"""

_PURCHASE_MONTHS = """
SELECT DISTINCT customer_id, date_trunc('month', try_strptime(invoice_date, '%m/%d/%Y %H:%M'))::DATE AS month
FROM invoice_lines
WHERE customer_id IS NOT NULL AND quantity > 0 AND try_strptime(invoice_date, '%m/%d/%Y %H:%M') IS NOT NULL
"""

MONTHLY_RETENTION_SQL = f"""
WITH months AS ({_PURCHASE_MONTHS}),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM months GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*)::BIGINT AS cohort_size FROM cohorts GROUP BY ALL),
grid AS (SELECT *, unnest(range(datediff('month', cohort_month, (SELECT max(month) FROM months)) + 1)) AS months_since FROM sizes)
SELECT g.cohort_month, months_since::INTEGER AS months_since, cohort_size,
       (SELECT count(*) FROM months m JOIN cohorts c USING (customer_id)
        WHERE c.cohort_month = g.cohort_month AND datediff('month', c.cohort_month, m.month) = g.months_since)::BIGINT AS active_customers
FROM grid g
"""

PRODUCT_CLASSES_SQL = """
WITH revenues AS (
  SELECT stock_code, coalesce(sum(quantity * CASE WHEN isfinite(unit_price) THEN unit_price::DECIMAL(12,2) END), 0)::DECIMAL(28,2) AS revenue
  FROM invoice_lines WHERE stock_code IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER by_revenue AS rank, sum(greatest(revenue, 0)) OVER () AS total,
         sum(greatest(revenue, 0)) OVER by_revenue - greatest(revenue, 0) AS better
  FROM revenues WINDOW by_revenue AS (ORDER BY revenue DESC, stock_code ROWS UNBOUNDED PRECEDING))
SELECT stock_code, revenue, rank,
       CASE WHEN revenue <= 0 THEN 'C' WHEN better * 100 < total * 80 THEN 'A' WHEN better * 100 < total * 95 THEN 'B' ELSE 'C' END AS class
FROM ranked
"""
