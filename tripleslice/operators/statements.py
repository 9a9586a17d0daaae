"""Statements with ranks: subsets without deprecated claims, and the direct facts that statements amount to.

A statement node carries a rank, a value and its references.  Statements are joined by their
own node, which few rows share, so no popular item, value or source ends up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..model import ENTITY, O, P, S, iri_prefix, semi_join, starts_with_any
from .joins import node_table


def keep_ranks(df: DataFrame, rank_predicate: str, ranks: Sequence[str], statement_prefix: str,
               detail_prefixes: Sequence[str]) -> DataFrame:
    """Rows of the statements that have one of the ranks, of their details, and rows that point to such a statement.

    Details are nodes with a detail prefix (references, values) that a kept statement points to; one that
    is shared with a dropped statement stays.  Each row is kept as often as it occurs.  Everything else goes.
    """
    details = [iri_prefix(p) for p in detail_prefixes]
    of_statement = F.col(S).startswith(iri_prefix(statement_prefix))
    ranked = df.where(of_statement & (F.col(P) == rank_predicate) & F.col(O).isin(list(ranks)))
    kept, few = node_table(ranked.select(F.col(S).alias(ENTITY)))
    edges = df.where(of_statement & starts_with_any(O, details))
    detail = semi_join(edges, kept, S, ENTITY, broadcast_keys=few).select(F.col(O).alias(ENTITY))
    nodes, small = node_table(kept.unionByName(detail))
    inside = semi_join(df, nodes, S, ENTITY, broadcast_keys=small)
    pointing = semi_join(df.where(F.col(O).startswith(iri_prefix(statement_prefix))), kept, O, ENTITY, broadcast_keys=few)
    return inside.unionByName(semi_join(pointing, nodes, S, ENTITY, how="left_anti", broadcast_keys=small))


def property_number(predicate: str, before: str) -> Column:
    """The digits of a property whose term is ``<before`` + digits + ``>``; an empty string for other terms."""
    return F.regexp_extract(predicate, rf"^\Q{iri_prefix(before)}\E([0-9]+)>\z", 1)


def direct_facts(df: DataFrame, claim_prefix: str, value_prefix: str, fact_prefix: str, item_prefix: str, statement_prefix: str,
                 rank_predicate: str, preferred: str, normal: str) -> DataFrame:
    """Distinct item-property-value triples of each property's best statements.

    An item's preferred statements of a property count, or else its normal ones; other ranks and
    statements without rank never do.  A statement with both ranks is preferred and normal.
    """
    statement = iri_prefix(statement_prefix)
    number = lambda before: property_number(P, before)
    claims = df.where(F.col(S).startswith(iri_prefix(item_prefix)) & F.col(P).startswith(iri_prefix(claim_prefix))
                      & F.col(O).startswith(statement)).select(F.col(O).alias("node"), number(claim_prefix).alias("n"), F.col(S).alias("item"))
    values = df.where(F.col(S).startswith(statement) & F.col(P).startswith(iri_prefix(value_prefix)) & F.col(O).isNotNull()) \
        .select(F.col(S).alias("node"), number(value_prefix).alias("n"), F.col(O).alias("value"))
    ranks = df.where(F.col(S).startswith(statement) & (F.col(P) == rank_predicate) & F.col(O).isin(preferred, normal)) \
        .groupBy(F.col(S).alias("node")).agg(F.max(F.col(O) == preferred).alias("preferred"), F.max(F.col(O) == normal).alias("normal"))
    found = claims.where("n != ''").distinct().join(values.distinct(), ["node", "n"]).join(ranks, "node")
    best = found.where("preferred").select("item", "n").distinct()
    rest = found.where("normal").join(best, ["item", "n"], "left_anti")
    columns = [F.col("item").alias(S), F.concat(F.lit(iri_prefix(fact_prefix)), "n", F.lit(">")).alias(P), F.col("value").alias(O)]
    return found.where("preferred").select(*columns).unionByName(rest.select(*columns)).distinct()
