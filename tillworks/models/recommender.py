"""Product recommendations based on clusters of customers with similar purchases.

Customers are embedded by purchase history and clustered with k-means, and the catalog is ranked per
cluster by its members' purchases. Each customer is recommended their cluster's top products that they
have not bought. Scoring every customer-product pair would scale quadratically with shop size; this
approach scales with the number of purchases.
"""

from itertools import chain

from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    collect_list,
    count,
    count_distinct,
    count_if,
    create_map,
    datediff,
    desc,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tillworks.functions.columns import or_zero
from tillworks.functions.times import date_of
from tillworks.models.clustering import fit_k_means
from tillworks.operators import catalog, orders
from tillworks.operators.customers import customer
from tillworks.operators.joins import union_by_name
from tillworks.operators.ordering import with_position
from tillworks.session import materialize, get_shuffle_partitions
from tillworks.sources.tables import Shop

NUM_CLUSTERS = 24
EMBEDDING_DIM = 20
ITERATIONS = 2
# Weight of a cluster's own purchases in its ranking; the remainder goes to shop-wide purchases.
CLUSTER_WEIGHT = 0.75
RANKS_PER_PAGE = 64


def get_purchases(shop: Shop, held_out_days: int = 0) -> DataFrame:
    """Return distinct rows of email, product_id and ``held_out``, which flags recent purchases."""
    held_out = (
        datediff(orders.latest_order_date(shop), date_of("created_at")) < held_out_days
    )
    catalog_lines = orders.join_lines_to_orders(shop).join(
        catalog.products(shop), "product_id", "left_semi"
    )
    return catalog_lines.select(
        customer(), "product_id", held_out.alias("held_out")
    ).distinct()


def cluster_customers(purchases: DataFrame) -> DataFrame:
    """Assign each customer a cluster (``group``) based on distinct (email, product_id) pairs.

    Customer embeddings are initialized pseudorandomly and refined by power iteration: each product
    takes the mean of its buyers, then each customer the mean of their products. Means are partially
    aggregated before the shuffle, so hot keys (best sellers, resellers) need no capping or skew handling.
    """
    counts = purchases.agg(
        count("*"), count_distinct("email"), count_distinct("product_id")
    ).first()
    purchase_count, customer_count, product_count = counts
    if not purchase_count:
        return assign_single_cluster(purchases)
    embedding_cols = [f"axis_{i}" for i in range(EMBEDDING_DIM)]

    def average_embeddings(df: DataFrame, key: str, key_count: int) -> DataFrame:
        # Smooth by the average purchase count per key so that rare products and customers do not dominate.
        smoothed_count = count("*") + purchase_count / key_count
        return materialize(
            df.groupBy(key).agg(
                *((F.sum(col) / smoothed_count).alias(col) for col in embedding_cols)
            )
        )

    embedded = purchases.withColumns(
        {col: xxhash64("email", lit(col)) / 2.0**63 for col in embedding_cols}
    )
    for _ in range(ITERATIONS):
        products = average_embeddings(embedded, "product_id", product_count)
        customers = average_embeddings(
            purchases.join(products, "product_id"), "email", customer_count
        )
        embedded = purchases.join(customers, "email")
    # Cast to single precision to drop the low-order bits, which depend on summation order.
    vectors = customers.select(
        "email",
        array_to_vector(array(embedding_cols).cast("array<float>")).alias("place"),
    )
    points = Normalizer(inputCol="place", outputCol="features").transform(vectors)
    model = fit_k_means(points, "email", NUM_CLUSTERS, iterations=15)
    return model.setPredictionCol("group").transform(points).select("email", "group")


def assign_single_cluster(purchases: DataFrame) -> DataFrame:
    """Assign all customers to the same cluster."""
    return purchases.select("email", lit(0).alias("group")).distinct()


def compute_popularity_scores(purchases: DataFrame) -> DataFrame:
    """Score each product by its number of buyers, for use with ``assign_single_cluster``."""
    return (
        purchases.groupBy("product_id")
        .agg(count("*").alias("score"))
        .withColumn("group", lit(0))
    )


def compute_cluster_scores(purchases: DataFrame, clusters: DataFrame) -> DataFrame:
    """Compute each product's ``score`` per cluster: a weighted mean of its cluster and shop-wide purchase shares."""
    cluster_counts = materialize(
        purchases.join(clusters, "email").groupBy("product_id", "group").count()
    )
    # Safe to collect: one row per cluster, and the number of clusters is fixed.
    cluster_totals = dict(cluster_counts.groupBy("group").sum("count").collect())
    totals_map = create_map(*map(lit, chain(*cluster_totals.items()))).cast(
        "map<int, bigint>"
    )
    cluster_share = or_zero("count") / F.col("size")
    shop_share = F.col("buyers") / sum(cluster_totals.values())
    return (
        cluster_counts.groupBy("product_id")
        .agg(F.sum("count").alias("buyers"))
        .select("*", explode(totals_map).alias("group", "size"))
        .join(cluster_counts, ["product_id", "group"], "left")
        .select(
            "group",
            "product_id",
            (CLUSTER_WEIGHT * cluster_share + (1 - CLUSTER_WEIGHT) * shop_share).alias(
                "score"
            ),
        )
    )


def recommend(
    purchases: DataFrame, clusters: DataFrame, scores: DataFrame, top_k: int = 10
) -> DataFrame:
    """Return email, place, product_id and score for each clustered customer's ``top_k`` unpurchased products.

    Rankings are paginated, and most customers need only the first page. The join key is salted by
    customer to avoid skew, and each page is replicated only to the salts that need it.
    """
    rankings = with_position(
        scores, [desc("score"), "product_id"], "rank", within="group"
    )
    pages = rankings.groupBy(
        "group", ceil(F.col("rank") / RANKS_PER_PAGE).alias("page")
    )
    pages = pages.agg(
        collect_list(struct("rank", "product_id", "score")).alias("ranks")
    )
    # A depth of the customer's purchase count plus top_k leaves top_k candidates after excluding purchases.
    customers = (
        purchases.groupBy("email")
        .agg((count("*") + top_k).alias("depth"))
        .join(clusters, "email")
    )
    page_requests = customers.select(
        "*",
        pmod(
            F.hash("email"), lit(get_shuffle_partitions(purchases.sparkSession))
        ).alias("salt"),
        explode(sequence(lit(1), ceil(F.col("depth") / RANKS_PER_PAGE))).alias("page"),
    )
    join_keys = ["group", "page", "salt"]
    salted_pages = (
        page_requests.select(join_keys).distinct().join(pages, ["group", "page"])
    )
    position = row_number().over(Window.partitionBy("email").orderBy("rank"))
    return (
        page_requests.join(salted_pages, join_keys)
        .select("email", "depth", inline("ranks"))
        .where("rank <= depth")
        .join(purchases, ["email", "product_id"], "left_anti")
        .select("email", position.alias("place"), "product_id", "score")
        .where(F.col("place") <= top_k)
    )


def hits(
    recommendations: DataFrame, baseline: DataFrame, held_out_purchases: DataFrame
) -> DataFrame:
    """Count the model and baseline recommendations that appear in the held-out purchases."""
    combined = union_by_name(
        recommendations.withColumn("ours", lit(True)),
        baseline.withColumn("ours", lit(False)),
    )
    hits = combined.join(held_out_purchases, ["email", "product_id"], "left_semi")
    return hits.agg(
        count_if("ours").alias("hits"), count_if(~F.col("ours")).alias("baseline_hits")
    )
