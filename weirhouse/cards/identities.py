"""Identity resolution: group cards into customers by the browser cookies on their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.operators.components import connected_components, with_component
from weirhouse.operators.joins import lookup_join
from weirhouse.storage import materialize

_CARD_HASH_COLUMN = "card_num_md5"


def resolve_cookie_identities(orders: DataFrame) -> DataFrame:
    """Assign each card an identity: its connected component in the graph of shared cookies.

    Cards sharing a cookie are linked to the minimum card hash (the anchor) rather than pairwise,
    so a widely shared cookie adds only one edge per card.
    """
    card_cookies = orders.select(_CARD_HASH_COLUMN, "cookie").filter(
        F.col(_CARD_HASH_COLUMN).isNotNull()
    )
    cookies = materialize(
        card_cookies.filter(F.col("cookie").isNotNull())
        .groupBy("cookie")
        .agg(
            F.min(_CARD_HASH_COLUMN).alias("anchor"),
            (F.min(_CARD_HASH_COLUMN) != F.max(_CARD_HASH_COLUMN)).alias("shared"),
        )
    )
    edges = (
        card_cookies.distinct()
        .join(cookies.filter("shared"), "cookie")
        .select(_CARD_HASH_COLUMN, "anchor")
    )
    # Attribute each cookie to its anchor card so it is counted exactly once in its identity.
    cards = (
        card_cookies.select(_CARD_HASH_COLUMN, F.lit(0).alias("anchored"))
        .union(cookies.select("anchor", F.lit(1)))
        .groupBy(_CARD_HASH_COLUMN)
        .agg(F.sum("anchored").alias("anchored"))
    )
    cards = materialize(
        with_component(cards, _CARD_HASH_COLUMN, connected_components(edges))
    )
    identities = cards.groupBy("component").agg(
        F.min(_CARD_HASH_COLUMN).alias("identity_id"),
        F.count("*").alias("cards"),
        F.sum("anchored").alias("cookies"),
    )
    return lookup_join(cards, identities, ["component"], "inner").drop(
        "component", "anchored"
    )
