"""Personalized product recommendations using item-to-item collaborative filtering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.baskets import get_basket_items, top_cooccurring_products
from footfall.operators.joins import lookup
from footfall.operators.ranking import number_rows, top_n_per_key
from footfall.operators.sessions import CUSTOMER_KEY
from footfall.sources.scratch import materialize

_RECOMMENDATION_KEY = ["customer_id", "product"]


class Recommender:
    """Item-based recommender built from customer-product interactions of any event type.

    Each product in a customer's history adds a similarity score to its ``neighbours``, the products
    it shares the most customers with. Popular products are the fallback if too few are unseen.
    """

    def __init__(self, events: DataFrame, neighbours: int = 50):
        self.neighbours = neighbours
        self.seen = get_basket_items(events, CUSTOMER_KEY)
        counts = self.seen.groupBy("product").agg((-F.count("*")).alias("order"))
        ranked = number_rows(counts, ["order", "product"])
        self.popularity = materialize(
            ranked.select("product", F.col("row_no").alias("rank"))
        )

    def recommend(self, n: int = 10) -> DataFrame:
        """Return up to ``n`` unseen products per customer, with ``pick_no`` and ``score``."""
        return self._best_unseen(self._votes().unionByName(self._popular(n)), n)

    def recommend_popular(self, n: int = 10) -> DataFrame:
        """Return the baseline: each customer's top ``n`` unseen products by customer count."""
        return self._best_unseen(self._popular(n), n)

    def _votes(self) -> DataFrame:
        # Rare products can have high cosine similarity by chance, so weight by log co-occurrence.
        similarity = F.col("cosine") * F.log1p("shared")
        nearest = top_cooccurring_products(self.seen, CUSTOMER_KEY, self.neighbours)
        return lookup(self.seen, nearest, ["product"]).select(
            "customer_id",
            F.col("other_product").alias("product"),
            similarity.alias("score"),
        )

    def _popular(self, n: int) -> DataFrame:
        """Return enough popular products for ``n`` unseen per customer, scored below neighbours."""
        ranks = F.sequence(F.lit(1), F.col("basket_size") + n)
        customers = self.seen.select("customer_id", "basket_size").distinct()
        candidate_ranks = customers.select(
            "customer_id", F.explode(ranks).alias("rank")
        )
        return lookup(candidate_ranks, self.popularity, ["rank"]).select(
            *_RECOMMENDATION_KEY, (1 / F.col("rank") - 1).alias("score")
        )

    def _best_unseen(self, candidates: DataFrame, n: int) -> DataFrame:
        score = F.coalesce(
            F.sum(F.when(F.col("score") > 0, F.col("score"))), F.max("score")
        )
        scores = candidates.groupBy(_RECOMMENDATION_KEY).agg(score.alias("score"))
        unseen = scores.join(self.seen, _RECOMMENDATION_KEY, "left_anti")
        sort_order = [F.desc("score"), F.asc("product")]
        recommendations = top_n_per_key(unseen, "customer_id", sort_order, n, "pick_no")
        return recommendations.select("customer_id", "pick_no", "product", "score")


def count_hits(recommendations: DataFrame, holdout_events: DataFrame) -> int:
    """Count the customers who later interacted with a product recommended to them."""
    interactions = holdout_events.select(_RECOMMENDATION_KEY).distinct()
    return (
        recommendations.join(interactions, _RECOMMENDATION_KEY, "left_semi")
        .select("customer_id")
        .distinct()
        .count()
    )
