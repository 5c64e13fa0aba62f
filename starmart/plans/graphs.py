"""Linking customer records into people: connected components over shared keys.

Records that share a key value (an email, phone digits, a normalised name
and address) belong together, transitively. Each group of records sharing
one key value is linked as a star to its smallest record id, which needs
one edge per record instead of one per pair, so a key shared by very many
records costs as many edges as records. Components are then found by
``starmart.operators.components``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import cents_to_money, phone_digits
from starmart.operators.components import connected_components
from starmart.plans.marts import customer_sales


def star_edges(records: DataFrame, node: str, keys: Sequence[Column]) -> DataFrame:
    """Undirected edges ``(src, dst)`` linking records that share a non-null key value."""
    edges = None
    for key in keys:
        keyed = records.select(F.col(node).alias("node"), key.alias("k")).where("k IS NOT NULL")
        hubs = keyed.groupBy("k").agg(F.min("node").alias("hub"))
        spokes = (keyed.join(hubs, "k").where(F.col("node") != F.col("hub"))
                  .select(F.col("node").alias("src"), F.col("hub").alias("dst")))
        both = spokes.unionByName(spokes.select(F.col("dst").alias("src"),
                                                F.col("src").alias("dst")))
        edges = both if edges is None else edges.unionByName(both)
    return edges.distinct()


def clusters(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` where component is the smallest node id of the node's component."""
    linked = connected_components(edges).withColumnRenamed("node", "linked")
    return (nodes.select("node").distinct().join(linked, F.col("node") == F.col("linked"), "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def identity_clusters(dim_customers: DataFrame) -> DataFrame:
    """Per customer: the smallest customer id linked to it through shared email or phone digits."""
    keys = [F.col("email"), phone_digits("phone")]
    edges = star_edges(dim_customers, "customer_id", keys)
    comps = clusters(dim_customers.select(F.col("customer_id").alias("node")), edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comps.join(sizes, "component")
            .select(F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"),
                    "cluster_size"))


def merge_accounts(dim_customers: DataFrame, memberships: DataFrame, fact: DataFrame) -> DataFrame:
    """One record per person: the accounts of each cluster combined, with all their purchases.

    ``memberships`` gives each customer's ``cluster_id``. The newest account that
    has a value provides it; the address comes whole from the newest account that
    has any part of one. Every choice is an aggregate, so a person with very many
    accounts is combined on the map side like any other.
    """
    newest = F.struct((-F.unix_micros("ingested_at")).alias("age"), "customer_id")
    address = [c for c in dim_customers.columns if c.startswith("address_")]

    def first_known(value: Column, known: Column) -> Column:
        # min_by passes over rows whose ordering is null.
        return F.min_by(value, F.when(known, newest))

    accounts = (dim_customers.join(memberships.select("customer_id", "cluster_id"), "customer_id")
                .join(customer_sales(fact).select("customer_id", "total_orders", "revenue_cents"),
                      "customer_id", "left"))
    has_address = F.coalesce(*address).isNotNull()
    merged = accounts.groupBy("cluster_id").agg(
        *[first_known(F.col(c), F.col(c).isNotNull()).alias(c)
          for c in ("full_name", "email", "phone")],
        first_known(F.struct(*address), has_address).alias("address"),
        F.min("customer_since").alias("customer_since"),
        F.count(F.lit(1)).alias("account_count"),
        F.coalesce(F.sum("total_orders"), F.lit(0)).alias("total_orders"),
        cents_to_money(F.coalesce(F.sum("revenue_cents"), F.lit(0))).alias("lifetime_value"))
    return merged.select("cluster_id", "full_name", "email", "phone", "address.*",
                         "customer_since", "account_count", "total_orders", "lifetime_value")


# --- fuzzy matching ------------------------------------------------------------------------

# Street words and their common short forms, for address keys.
STREET_ABBREVIATIONS = {"street": "st", "avenue": "ave", "road": "rd", "drive": "dr",
                        "lane": "ln", "boulevard": "blvd", "court": "ct", "place": "pl",
                        "north": "n", "south": "s", "east": "e", "west": "w"}


# Accented letters and their plain forms, position by position.
_ACCENTED = "áàâäãå" "éèêë" "íìîï" "óòôöõø" "úùûü" "ñçýÿ"
_PLAIN = "aaaaaa" "eeee" "iiii" "oooooo" "uuuu" "ncyy"


def _words(text: Column) -> Column:
    """Lower-case words of a text with accents and punctuation removed."""
    plain = F.translate(F.lower(text), _ACCENTED, _PLAIN)
    return F.filter(F.split(F.regexp_replace(plain, r"[^a-z0-9 ]", " "), " +"),
                    lambda w: F.length(w) > 0)


def name_key(name: Column) -> Column:
    """Spelling-tolerant name key: the sorted sound codes of the name's words."""
    codes = F.transform(_words(name), lambda w: F.soundex(w))
    return F.when(F.size(codes) > 0, F.array_join(F.array_sort(codes), " "))


def street_key(street: Column) -> Column:
    """Address key: house number and words with common abbreviations applied."""
    words = _words(street)
    mapping = F.create_map(*[F.lit(x) for kv in STREET_ABBREVIATIONS.items() for x in kv])
    short = F.transform(words, lambda w: F.coalesce(F.element_at(mapping, w), w))
    return F.when(F.size(short) > 0, F.array_join(short, " "))


def fuzzy_customer_matches(records: DataFrame) -> DataFrame:
    """Group customer records that likely describe one person.

    ``records`` has ``record_id``, ``name``, ``email``, ``address_street`` and
    ``address_zip``. Two records match when their name keys (sound codes,
    so case, accents, punctuation and many misspellings do not matter)
    are equal and they share the zip, the street key or the normalised
    email. Matches are transitive. Returns ``record_id``, ``match_id`` (the
    smallest record id of its group) and ``match_size``.
    """
    nk = name_key(F.col("name"))
    digits = F.regexp_replace(F.col("address_zip"), r"[^0-9]", "")
    sep = F.lit("|")
    # concat is null when any part is null, so a missing zip, street or email links nothing.
    keys = [F.when(F.length(digits) > 0, F.concat(nk, sep, F.lpad(digits, 5, "0"))),
            F.concat(nk, sep, street_key(F.col("address_street"))),
            F.concat(nk, sep, F.lower(F.trim(F.col("email"))))]
    edges = star_edges(records, "record_id", keys)
    comps = clusters(records.select(F.col("record_id").alias("node")), edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("match_size"))
    return (comps.join(sizes, "component")
            .select(F.col("node").alias("record_id"), F.col("component").alias("match_id"),
                    "match_size"))

