"""Item co-occurrence for market basket analysis. The input has the columns ``basket`` and ``item``.

The number of pairs in a basket is quadratic in its size, so *large* baskets are handled separately:

* Each item's biggest large basket (``held``) is excluded from pair generation for that item. Its contribution
  is derived from its size, aggregates over it and candidate lookups, as in prefix filtering
  (Chaudhuri et al., ICDE 2006). A single basket can therefore contain any share of the rows.
* The remaining large baskets are split into tiles that are processed by different tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changemill.operators.joins import lookup_join, union_by_name
from changemill.sources.scratch import IterationMaterializer, materialize

# The approximate number of items per tile. Baskets with more items than this are treated as large.
TILE_SIZE = 256

_STEPS_PER_WRITE = 2


def build_memberships(line_items: DataFrame) -> DataFrame:
    """Return the distinct non-null (basket, item) pairs, materialized for reuse by downstream steps."""
    return materialize(
        line_items.select("basket", "item").dropna().distinct(), "baskets"
    )


def find_frequent_pairs(
    memberships: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the pairs ``item`` < ``other`` that share at least two baskets, with the basket count as ``together``."""
    plan = _PairingPlan(memberships, tile_size)
    pair_counts = (
        plan.meet(plan.open_rows)
        .filter("item < other")
        .groupBy("item", "other", "held", "other_held")
        .agg(F.count("*").alias("together"))
    )
    # Only the smaller excluded basket needs checking: if the larger contained both items, it would be excluded for both.
    smaller_basket = F.least("held", "other_held")
    lookup_item = F.when(
        smaller_basket.eqNullSafe(F.col("held")), F.col("other")
    ).otherwise(F.col("item"))
    candidates = pair_counts.filter(
        (F.col("together") > 1) | smaller_basket.isNotNull()
    )
    return (
        plan.with_presence(
            candidates.withColumns(
                {"basket": smaller_basket["basket"], "guest": lookup_item}
            )
        )
        .selectExpr("item", "other", "together + int(present) AS together")
        .filter("together > 1")
    )


def count_cooccurring_items(
    memberships: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Count the distinct other items that share a basket with each item as ``partners``, omitting items with none."""
    plan = _PairingPlan(memberships, tile_size)
    pairs = (
        plan.meet(plan.rows)
        .filter("item <> other")
        .selectExpr("item", "other AS guest", "held.basket")
    )
    other_basket_counts = plan.with_presence(pairs.distinct()).selectExpr(
        "item", "bigint(NOT present) AS partners"
    )
    excluded_basket_counts = plan.held.selectExpr("item", "held.size - 1 AS partners")
    return (
        other_basket_counts.union(excluded_basket_counts)
        .groupBy("item")
        .agg(F.sum("partners").alias("partners"))
    )


def basket_pagerank(
    memberships: DataFrame, num_iterations: int, damping: float
) -> DataFrame:
    """Compute each item's PageRank ``score``, with one edge per shared basket. Isolated items are omitted.

    No pairs are generated. Contributions are summed per basket (``pool``) and each item receives its baskets' sums.
    An extra per-item sum with a negative weight cancels the item's contribution to its own score.
    """
    basket_sizes = (
        memberships.groupBy("basket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    shared_memberships = lookup_join(memberships, basket_sizes, ["basket"], "inner")
    weighted_degree = F.sum(F.col("size") - 1).alias("strength")
    items = materialize(
        shared_memberships.groupBy("item").agg(
            weighted_degree, (-F.count("*")).alias("weight")
        ),
        "items",
    )
    incidence = [
        shared_memberships.selectExpr("item", "basket", "1L AS weight"),
        items.selectExpr("*", "item AS owner"),
    ]
    incidence = materialize(union_by_name(incidence), "pools")

    uniform_score = 1 / max(items.count(), 1)
    new_score = (
        (1 - damping) * uniform_score + damping * F.sum(F.col("weight") * F.col("pool"))
    ).alias("score")
    scores = items.withColumn("score", F.lit(uniform_score))
    materializer = IterationMaterializer(memberships.sparkSession, "pagerank")
    for iteration in range(1, num_iterations + 1):
        contributions = lookup_join(
            incidence, scores.selectExpr("item", "score / strength AS share"), ["item"]
        )
        contribution_sums = contributions.groupBy("basket", "owner").agg(
            F.sum("share").alias("pool")
        )
        incoming = lookup_join(incidence, contribution_sums, ["basket", "owner"])
        scores = incoming.groupBy("item").agg(
            F.max("strength").alias("strength"), new_score
        )
        if iteration % _STEPS_PER_WRITE == 0:
            scores = materializer.advance(scores)
    return scores.select("item", "score")


class _PairingPlan:
    """Memberships annotated with each item's excluded basket (``held``) and tile counts for both self-join sides."""

    def __init__(self, memberships: DataFrame, tile_size: int) -> None:
        large_baskets = (
            memberships.groupBy("basket")
            .agg(F.count("*").alias("size"))
            .filter(F.col("size") > tile_size)
        )
        large_basket_items = lookup_join(
            memberships, large_baskets, ["basket"], "inner"
        )
        # limit(0) lets Catalyst recognize the relation as empty and eliminate joins against it.
        self.big_members = (
            large_basket_items.limit(0)
            if large_baskets.isEmpty()
            else materialize(large_basket_items, "big-baskets")
        )
        self.held = self.big_members.groupBy("item").agg(
            F.max(F.struct("size", "basket")).alias("held")
        )
        is_pairable = F.expr("NOT basket <=> held.basket")
        tile_counts = (
            lookup_join(self.big_members, self.held, ["item"], "inner")
            .groupBy("basket")
            .agg(
                F.ceil(F.count("*") / tile_size).alias("tiles"),
                F.ceil(F.count_if(is_pairable) / tile_size).alias("open_tiles"),
            )
        )
        self.rows = lookup_join(
            lookup_join(memberships, self.held, ["item"]), tile_counts, ["basket"]
        ).fillna(1, ["tiles", "open_tiles"])
        self.open_rows = self.rows.filter(is_pairable)

    def meet(self, other_memberships: DataFrame) -> DataFrame:
        """Pair each non-excluded membership with the ``other_memberships`` in the same basket, using a tiled join."""
        left = self.open_rows.selectExpr(
            "basket",
            "item",
            "held",
            "pmod(hash(item), open_tiles) AS row",
            "explode(sequence(0, tiles - 1)) AS col",
        )
        right = other_memberships.filter("open_tiles > 0").selectExpr(
            "basket",
            "item AS other",
            "held AS other_held",
            "explode(sequence(0, open_tiles - 1)) AS row",
            "pmod(hash(item), tiles) AS col",
        )
        return left.join(right.hint("merge"), ["basket", "row", "col"])

    def with_presence(self, candidates: DataFrame) -> DataFrame:
        """Add a ``present`` flag indicating whether the item in ``guest`` belongs to the large basket in ``basket``."""
        membership_lookup = self.big_members.selectExpr(
            "basket", "item AS guest", "true AS present"
        )
        return lookup_join(candidates, membership_lookup, ["basket", "guest"]).fillna(
            False, ["present"]
        )
