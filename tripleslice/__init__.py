"""tripleslice: cut subsets out of very large knowledge graphs with Spark.

A graph is a DataFrame of ``subject``, ``predicate`` and ``object`` strings in
N-Triples form.  Readers and writers live in :mod:`tripleslice.sources`, term
expressions in :mod:`tripleslice.functions`, filters, semi-joins, profiles and
change feeds in :mod:`tripleslice.operators`, traversals in
:mod:`tripleslice.plans`, stream jobs in :mod:`tripleslice.streaming`, and
ready-made jobs over a folder of Parquet tables in :mod:`tripleslice.jobs`.
"""

from .model import ENTITY, O, P, S, TRIPLES, entity_frame
from .operators.filters import (
    extract_contextual_facts,
    extract_externals,
    extract_item_facts,
    extract_labels,
    extract_non_label_literals,
    keep_languages,
    match_triples,
    remove_externals,
    remove_literals,
)
from .plans.hierarchy import instances_of_subclasses, transitive_subjects
from .sources.readers import read_triples
from .sources.writers import write_entities, write_triples

__all__ = [
    "ENTITY", "O", "P", "S", "TRIPLES", "entity_frame", "extract_contextual_facts", "extract_externals",
    "extract_item_facts", "extract_labels", "extract_non_label_literals", "instances_of_subclasses",
    "keep_languages", "match_triples", "read_triples", "remove_externals", "remove_literals",
     "transitive_subjects",
    "write_entities", "write_triples",
]
