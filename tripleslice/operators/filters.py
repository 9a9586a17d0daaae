"""Layer filters: each maps a triple table to the sub-bag of rows that pass a test.

All of them are one ``where`` over prefix and membership tests, so they run as a
single scan-filter stage with no shuffle, keep duplicates and keep row order
within partitions.  ``startswith`` and ``isin`` are pushed into Parquet scans.

A null in a tested column drops the row; a null in an untested column passes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.terms import LABEL_PREDICATES, LANG_LITERAL_RE, ascii_lower, is_iri, lang_tag
from ..model import O, P, S, iri_prefix, starts_with_any


def _position_test(column: str, members, exclude):
    """Membership test for one position; ``None`` or empty means unconstrained."""
    test = F.lit(True)
    if members:
        test = test & F.col(column).isin(list(members))
    if exclude:
        test = test & F.col(column).isNotNull() & ~F.col(column).isin(list(exclude))
    return test


def match_triples(df: DataFrame, subjects: Iterable[str] | None = None, predicates: Iterable[str] | None = None,
                  objects: Iterable[str] | DataFrame | None = None, exclude_subjects: Iterable[str] | None = None,
                  exclude_predicates: Iterable[str] | None = None, exclude_objects: Iterable[str] | None = None,
                  ) -> DataFrame:
    """Triple-pattern filter: each position is unconstrained, in a set, or not in a set.

    Each position is negated on its own.  ``objects`` may also be an entity
    DataFrame (one column), in which case it is applied as a semi-join so that a
    large set never has to be listed in the plan.
    """
    test = (
        _position_test(S, subjects, exclude_subjects)
        & _position_test(P, predicates, exclude_predicates)
        & _position_test(O, None if isinstance(objects, DataFrame) else objects, exclude_objects)
    )
    out = df.where(test)
    if isinstance(objects, DataFrame):
        keys = objects.select(F.col(objects.columns[0]).alias("__obj")).where(F.col("__obj").isNotNull()).distinct()
        out = out.join(keys, out[O] == keys["__obj"], "left_semi").select(S, P, O)
    return out


def remove_literals(df: DataFrame) -> DataFrame:
    """Rows whose object is an IRI; literals, blank nodes and null objects go."""
    return df.where(is_iri(O))


def remove_externals(df: DataFrame, internal_prefix: str) -> DataFrame:
    """Rows whose object is an IRI of the internal namespace (drops literals too)."""
    return df.where(F.col(O).startswith(iri_prefix(internal_prefix)))


def extract_externals(df: DataFrame, internal_prefix: str) -> DataFrame:
    """Rows whose object is an IRI outside the internal namespace."""
    return df.where(is_iri(O) & ~F.col(O).startswith(iri_prefix(internal_prefix)))


def extract_labels(df: DataFrame, label_predicates: Iterable[str] = LABEL_PREDICATES) -> DataFrame:
    """Labelling rows: the predicate is one of the label predicates, whatever the object."""
    labels = list(label_predicates)
    if not labels:
        return df.where(F.lit(False))
    return df.where(F.col(P).isin(labels))


def extract_non_label_literals(df: DataFrame, label_predicates: Iterable[str] = LABEL_PREDICATES) -> DataFrame:
    """Rows with a non-IRI object (literals and blank nodes) and a non-label predicate."""
    labels = list(label_predicates)
    test = F.col(O).isNotNull() & ~is_iri(O) & F.col(P).isNotNull()
    if labels:
        test = test & ~F.col(P).isin(labels)
    return df.where(test)


def extract_item_facts(df: DataFrame, fact_prefix: str, item_prefix: str) -> DataFrame:
    """Direct facts that point to an item: fact predicate and item object."""
    return df.where(F.col(P).startswith(iri_prefix(fact_prefix)) & F.col(O).startswith(iri_prefix(item_prefix)))


def extract_item_edges(df: DataFrame, fact_prefix: str, item_prefix: str) -> DataFrame:
    """Direct facts between two items: item subject, fact predicate, item object."""
    return extract_item_facts(df, fact_prefix, item_prefix).where(F.col(S).startswith(iri_prefix(item_prefix)))


def extract_contextual_facts(df: DataFrame, item_prefix: str, intermediate_prefixes: Iterable[str]) -> DataFrame:
    """Item -> intermediate node edges, and intermediate node -> any IRI edges.

    With no intermediate prefix nothing is kept.
    """
    mids = [iri_prefix(x) for x in intermediate_prefixes]
    if not mids:
        return df.where(F.lit(False))
    item = iri_prefix(item_prefix)
    into = F.col(S).startswith(item) & starts_with_any(O, mids)
    out_of = starts_with_any(S, mids) & is_iri(O)
    return df.where(into | out_of)


def keep_languages(df: DataFrame, languages: Iterable[str]) -> DataFrame:
    """Drop language-tagged literals whose tag is not one of ``languages`` or a sub-tag of one.

    Tags compare case-insensitively (ASCII); all other rows, nulls included, pass.
    """
    langs = [x.lower() for x in languages]
    tag = ascii_lower(lang_tag(O))
    allowed = F.lit(False)
    for lang in langs:
        allowed = allowed | (tag == lang) | tag.startswith(lang + "-")
    tagged = F.col(O).isNotNull() & F.col(O).startswith('"') & F.col(O).rlike("(?s)^" + LANG_LITERAL_RE + r"\z")
    return df.where(~F.coalesce(tagged & ~allowed, F.lit(False)))
