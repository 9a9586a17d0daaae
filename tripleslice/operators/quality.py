"""Quality checks on a triple table: invalid terms, dangling references, unlabelled items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.terms import IRI_TERM_RE, LANG_LITERAL_PARTS_RE, OBJECT_TERM_RE, SUBJECT_TERM_RE, decode_escapes
from ..model import ENTITY, O, P, S, iri_prefix


def validate_triples(df: DataFrame) -> DataFrame:
    """One row per input row occurrence and problem found, with the row's terms unchanged.

    Problems: ``null_term``, ``space`` (edge white space), ``bad_subject``,
    ``bad_predicate`` and ``bad_object`` (the whole term must match the grammar).
    """
    def edge_space(c: str):
        return F.col(c).rlike(r"^\s|\s\z")

    checks = [
        ("null_term", F.col(S).isNull() | F.col(P).isNull() | F.col(O).isNull()),
        ("space", F.coalesce(edge_space(S), F.lit(False)) | F.coalesce(edge_space(P), F.lit(False))
         | F.coalesce(edge_space(O), F.lit(False))),
        ("bad_subject", F.col(S).isNotNull() & ~F.col(S).rlike(SUBJECT_TERM_RE)),
        ("bad_predicate", F.col(P).isNotNull() & ~F.col(P).rlike(IRI_TERM_RE)),
        ("bad_object", F.col(O).isNotNull() & ~F.col(O).rlike(OBJECT_TERM_RE)),
    ]
    problems = F.filter(
        F.array(*[F.when(F.coalesce(test, F.lit(False)), F.lit(name)) for name, test in checks]),
        lambda x: x.isNotNull(),
    )
    return df.select(S, P, O, F.explode(problems).alias("problem"))


def dangling_item_objects(df: DataFrame, item_prefix: str) -> DataFrame:
    """Distinct item objects that are never the subject of any row."""
    objects = df.where(F.col(O).startswith(iri_prefix(item_prefix))).select(F.col(O).alias(ENTITY)).distinct()
    subjects = df.where(F.col(S).isNotNull()).select(F.col(S).alias(ENTITY)).distinct()
    return objects.join(subjects, ENTITY, "left_anti")


def items_without_labels(df: DataFrame, item_prefix: str, label_predicate: str) -> DataFrame:
    """Distinct item subjects with no ``label_predicate`` row that has a non-null object."""
    items = df.where(F.col(S).startswith(iri_prefix(item_prefix))).select(F.col(S).alias(ENTITY)).distinct()
    labelled = df.where((F.col(P) == label_predicate) & F.col(O).isNotNull()).select(F.col(S).alias(ENTITY))
    return items.join(labelled, ENTITY, "left_anti")


def label_table(df: DataFrame, item_prefix: str, label_predicate: str) -> DataFrame:
    """Label rows of items as ``(item, lang, text)`` with the literal's escapes decoded."""
    rows = df.where(
        (F.col(P) == label_predicate) & F.col(S).startswith(iri_prefix(item_prefix)) & F.col(O).startswith('"')
    )
    parts = "(?s)^" + LANG_LITERAL_PARTS_RE + r"\z"
    parsed = rows.select(
        F.col(S).alias("item"),
        F.regexp_extract(F.col(O), parts, 1).alias("body"),
        F.regexp_extract(F.col(O), parts, 2).alias("lang"),
    ).where(F.col("lang") != "")
    return parsed.select("item", "lang", decode_escapes(F.col("body")).alias("text")).distinct()
