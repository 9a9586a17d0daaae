"""One nested document per item: names, statements, qualifiers and references.

Statements are put together by their own node first.  Only the last step gathers by item, so a
popular item fills a task no earlier than its document does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..model import O, P, S, iri_prefix
from .statements import property_number


@dataclass(frozen=True)
class Layout:
    """Where a dump keeps the parts of a document: prefixes without, terms with angle brackets."""

    item: str
    claim: str
    value: str
    qualifier: str
    label: str
    description: str
    alias: str
    rank: str
    source: str


def _numbered(prefix: str) -> Column:
    """``P`` and the number of a property under ``prefix``; null for other predicates."""
    number = property_number(P, prefix)
    return F.when(number != "", F.concat(F.lit("P"), number))


def _set(column: Column) -> Column:
    """Distinct non-null values of a group, ascending."""
    return F.sort_array(F.collect_set(column))


def entity_documents(df: DataFrame, layout: Layout) -> DataFrame:
    """``(entity, labels, descriptions, aliases, claims)``, one row per item that is a subject.

    A claim is a property, its statement node and value with the statement's ranks, qualifiers and
    references.  Arrays are never null and ascend, fields first to last.  Rows with a null term are left
    out and repeated rows count once.
    """
    rows = df.where(F.col(S).isNotNull() & F.col(P).isNotNull() & F.col(O).isNotNull())
    is_item = F.col(S).startswith(iri_prefix(layout.item))

    claims = rows.where(is_item & F.col(P).startswith(iri_prefix(layout.claim))) \
        .select(F.col(S).alias("entity"), _numbered(layout.claim).alias("property"), F.col(O).alias("statement")) \
        .where(F.col("property").isNotNull()).distinct()
    values = rows.where(F.col(P).startswith(iri_prefix(layout.value))) \
        .select(F.col(S).alias("statement"), _numbered(layout.value).alias("property"), F.col(O).alias("value")) \
        .where(F.col("property").isNotNull()).distinct()
    qualifier = _numbered(layout.qualifier)
    about = rows.where(F.col(P).isin(layout.rank, layout.source) | F.col(P).startswith(iri_prefix(layout.qualifier)))
    details = about.groupBy(F.col(S).alias("statement")).agg(
        _set(F.when(F.col(P) == layout.rank, F.col(O))).alias("ranks"),
        _set(F.when(qualifier.isNotNull(), F.struct(qualifier.alias("property"), F.col(O).alias("value")))).alias("qualifiers"),
        _set(F.when(F.col(P) == layout.source, F.col(O))).alias("references"))
    none = F.array().cast("array<string>")
    claim = F.struct("property", "statement", "value", F.coalesce("ranks", none).alias("ranks"),
                     F.coalesce("qualifiers", F.array().cast("array<struct<property:string,value:string>>")).alias("qualifiers"),
                     F.coalesce("references", none).alias("references"))
    claims = claims.join(values, ["statement", "property"]).join(details, "statement", "left").select("entity", claim.alias("claim"))

    # A row without any of these parts still names an item.
    part = lambda predicate, name: F.when(F.col(P) == predicate, F.col(O)).alias(name)
    names = rows.where(is_item).select(F.col(S).alias("entity"), part(layout.label, "label"),
                                       part(layout.description, "description"), part(layout.alias, "alias")).distinct()
    gathered = names.unionByName(claims, allowMissingColumns=True).groupBy("entity")
    return gathered.agg(_set(F.col("label")).alias("labels"), _set(F.col("description")).alias("descriptions"),
                        _set(F.col("alias")).alias("aliases"), F.sort_array(F.collect_list("claim")).alias("claims"))
