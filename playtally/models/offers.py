"""Product recommendations: frequent itemset mining and personalised offers."""

import math
from datetime import date

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    rint,
    row_number,
    sequence,
    size,
    sort_array,
    to_date,
    try_divide,
    when,
)

from playtally.functions.columns import all_not_null, total
from playtally.operators.facts import catalog_products
from playtally.operators.frames import union_by_name
from playtally.operators.joins import lookup_join, tiled_join
from playtally.operators.ranking import top_k_by_sum
from playtally.operators.running import with_preceding_aggregates
from playtally.session import shuffle_partitions
from playtally.sources.schema import (
    DOUBLE,
    LONG,
    PRODUCT_CATALOG,
    PURCHASES,
    TEXT,
    Table,
)
from playtally.sources.scratch import materialize
from playtally.sources.tables import create_empty_df, load, open_source_and_target

PRODUCT_SETS = Table(
    "product_sets",
    {"products": TEXT, "set_size": "int", "buyers": LONG, "support": DOUBLE},
)
OFFERS = Table(
    "offers", {"player_id": LONG, "place": "int", "product_id": TEXT, "score": DOUBLE}
)

# The recommender is trained on purchases before this date and evaluated on purchases on or after it.
OFFERS_START_DATE = date(2025, 3, 1)

# Affinities are fixed-point integers (millionths), so that scores do not depend on summation order.
_AFFINITY_SCALE = 1_000_000


def product_sets(
    purchases: DataFrame, inverse_min_support: int = 50, min_buyers: int = 3
) -> DataFrame:
    """Run FP-growth to find itemsets with support of at least 1 / `inverse_min_support` and `min_buyers` or more buyers."""
    paid_purchases = purchases.filter(
        all_not_null("player_id", "product_id") & (col("price_eur") > 0)
    )
    player_products = materialize(
        paid_purchases.select("player_id", "product_id").distinct()
    )
    buyer_count = player_products.select("player_id").distinct().count()
    min_count = max(math.ceil(buyer_count / inverse_min_support), min_buyers)
    if buyer_count < min_count:
        return create_empty_df(purchases.sparkSession, PRODUCT_SETS)

    # Infrequent products cannot be in a frequent itemset. Pruning them caps each basket at
    # `inverse_min_support` times the mean basket size.
    frequent_products = (
        player_products.groupBy("product_id").count().filter(col("count") >= min_count)
    )
    baskets = (
        lookup_join(player_products, frequent_products, "product_id", "left")
        .groupBy("player_id")
        .agg(collect_list(when(isnotnull("count"), col("product_id"))).alias("items"))
    )
    return (
        FPGrowth(
            minSupport=(min_count - 0.5) / buyer_count,
            numPartitions=shuffle_partitions(purchases.sparkSession),
        )
        .fit(baskets)
        .freqItemsets.select(
            array_join(sort_array("items"), "|").alias("products"),
            size("items").alias("set_size"),
            col("freq").alias("buyers"),
            (col("freq") / buyer_count).alias("support"),
        )
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of products frequently bought by the same players, as candidates for bundles."""
    return product_sets(*load(spark, data_dir, PURCHASES))


def first_purchases(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the `day` of the first paid purchase for each player and catalogue product."""
    paid_purchases = purchases.filter(
        all_not_null("player_id", "purchase_time_utc") & (col("price_eur") > 0)
    )
    first_dates = paid_purchases.groupBy("player_id", "product_id").agg(
        to_date(F.min("purchase_time_utc")).alias("day")
    )
    return lookup_join(
        first_dates,
        catalog_products(catalog).select("product_id"),
        "product_id",
        "left_semi",
        skewed_like=purchases,
    )


class Recommender:
    """Item-based recommender that scores a product by its mean co-purchase rate with the products a player owns.

    Only co-purchased product pairs are counted, so the cost scales with purchases rather than with catalogue
    size. All other products score 0, and ties are broken by popularity. The results are exact, although
    candidates that cannot reach a player's top k are pruned.
    """

    def __init__(
        self, player_products: DataFrame, catalog: DataFrame, places: int
    ) -> None:
        """Fit on the distinct (`player_id`, `product_id`) pairs of past purchases, for `places` offers per player."""
        self._owned = player_products
        self._places = places
        all_products = union_by_name(
            [player_products, catalog_products(catalog).select("product_id")]
        )
        sales = materialize(
            all_products.groupBy("product_id").agg(count("player_id").alias("buyers"))
        )
        with_sort_keys = sales.selectExpr(
            "*", "buyers >= 0 AS is_listed", "-buyers AS descending"
        )
        ranked = with_preceding_aggregates(
            with_sort_keys,
            ["is_listed"],
            ["descending", "product_id"],
            sums={"rank": lit(1)},
        )
        self._sales = materialize(ranked.select("rank", *sales.columns))

        # Take (basket size + `places`) best sellers per player, so enough remain after excluding owned products.
        basket_sizes = player_products.groupBy("player_id").agg(
            count("*").alias("basket")
        )
        candidate_ranks = basket_sizes.withColumn(
            "rank", explode(sequence(lit(0), col("basket") + places - 1))
        )
        self._best_sellers = materialize(
            lookup_join(candidate_ranks, self._sales, "rank")
        )
        self._baskets = self._best_sellers.filter("rank = 0").select(
            "player_id", "basket"
        )

    def personal_offers(self) -> DataFrame:
        """Return each player's top-scoring products, excluding those they already own."""
        owned_products = self._owned.selectExpr(
            "player_id AS owner", "product_id AS key"
        )
        top_items = top_k_by_sum(
            owned_products, materialize(self._affinities()), self._places
        )
        scored = top_items.selectExpr(
            "owner AS player_id", "item AS product_id", "rank", "points"
        )
        top_offers = self._best(
            union_by_name([scored, self._best_sellers]), "points"
        ).join(self._baskets, "player_id")
        return top_offers.withColumn(
            "score", col("score") / _AFFINITY_SCALE / col("basket")
        )

    def popular_offers(self) -> DataFrame:
        """Return the popularity baseline: the products with the most buyers that each player does not own."""
        return self._best(self._best_sellers, "buyers")

    def _affinities(self) -> DataFrame:
        """Compute `points`, the scaled share of `key` buyers who also bought `item`, with the item's sales `rank`."""
        owned_products = lookup_join(self._owned, self._baskets, "player_id")
        join_sides = (
            owned_products.withColumnRenamed("product_id", name)
            for name in ("key", "item")
        )
        pairs = tiled_join(*join_sides, "player_id", "basket").filter("key <> item")
        pair_counts = materialize(pairs.groupBy("key", "item").count())
        with_buyers = lookup_join(
            pair_counts, self._sales.selectExpr("product_id AS key", "buyers"), "key"
        )
        with_rank = lookup_join(
            with_buyers,
            self._sales.selectExpr("product_id AS item", "rank"),
            "item",
            skewed_like=pair_counts,
        )
        affinity = rint(col("count") * _AFFINITY_SCALE / col("buyers")).cast("long")
        return with_rank.select("key", "item", "rank", affinity.alias("points")).filter(
            "points > 0"
        )

    def _best(self, candidates: DataFrame, points: str) -> DataFrame:
        scored = (
            union_by_name([candidates, self._owned.withColumn("is_owned", lit(True))])
            .groupBy("player_id", "product_id")
            .agg(
                total(points).alias("score"),
                F.min("rank").alias("rank"),
                bool_or("is_owned").alias("is_owned"),
            )
        )
        rank_window = Window.partitionBy("player_id").orderBy(desc("score"), "rank")
        ranked = scored.filter(isnull("is_owned")).withColumn(
            "place", row_number().over(rank_window)
        )
        return ranked.filter(col("place") <= self._places).select(*OFFERS.columns)


def hit_rates(
    offers_by_method: dict[str, DataFrame], test_purchases: DataFrame
) -> DataFrame:
    """Return one row with the number of test players and, per method, the share who bought a recommended product."""
    tagged_offers = [
        df.select("player_id", "product_id", lit(method).alias("seen_in"))
        for method, df in offers_by_method.items()
    ]
    hits = (
        union_by_name(
            [
                test_purchases.selectExpr("player_id", "product_id", "true AS bought"),
                *tagged_offers,
            ]
        )
        .groupBy("player_id", "product_id")
        .agg(
            bool_or("bought").alias("bought"),
            *(
                bool_or(col("seen_in") == method).alias(method)
                for method in offers_by_method
            ),
        )
        .filter("bought")
        .groupBy("player_id")
        .agg(*(bool_or(method).alias(method) for method in offers_by_method))
    )
    rates = (
        try_divide(count_if(method), count("*")).alias(f"{method}_hit_rate")
        for method in offers_by_method
    )
    return hits.agg(count("*").alias("test_players"), *rates)


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    offers_from: date = OFFERS_START_DATE,
    places: int = 5,
) -> DataFrame:
    """Write each payer's recommended products, and a report comparing their hit rate with the popularity baseline."""
    source, target = open_source_and_target(spark, data_dir, output_dir)
    catalog = source.read(PRODUCT_CATALOG)
    first_purchase_dates = materialize(first_purchases(source.read(PURCHASES), catalog))
    train_purchases = first_purchase_dates.filter(col("day") < offers_from).drop("day")
    recommender = Recommender(train_purchases, catalog, places)
    target.write(recommender.personal_offers(), OFFERS)

    offers = target.read(OFFERS)
    baseline_offers = recommender.popular_offers()
    test_purchases = first_purchase_dates.filter(col("day") >= offers_from).join(
        train_purchases, "player_id", "left_semi"
    )
    target.save(
        hit_rates({"personal": offers, "popular": baseline_offers}, test_purchases),
        "offers_quality",
    )
    return offers
