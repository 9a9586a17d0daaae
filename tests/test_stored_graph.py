"""The stored item graph after updates equals the graph computed anew, and only affected subjects are written again."""

import random
from datetime import datetime

import pytest
from helpers import bag, triples_df

from tripleslice.operators.changes import apply_changes
from tripleslice.operators.stored_graph import store_item_graph, update_item_graph
from tripleslice.tables import complete_versions

PREFIXES = ("http://x/s/", "<http://x/Q", "http://x/r/")
ITEMS, STATEMENTS, REFERENCES = (lambda i: f"<http://x/Q{i}>"), (lambda i: f"<http://x/s/{i}>"), (lambda i: f"<http://x/r/{i}>")
P = "<http://x/p>"
#: Made-up graph: statements 1 and 2 cite reference 1, which names an item; statement 3 cites reference 2, which names none.
DUMP = [(ITEMS(1), P, STATEMENTS(1)), (ITEMS(1), P, STATEMENTS(3)), (ITEMS(2), P, '"label"'), (ITEMS(2), P, ITEMS(1)),
        (STATEMENTS(1), P, REFERENCES(1)), (STATEMENTS(1), P, '"value"'), (STATEMENTS(2), P, REFERENCES(1)),
        (STATEMENTS(3), P, REFERENCES(2)), (STATEMENTS(3), P, "<http://other/>"),
        (REFERENCES(1), P, ITEMS(9)), (REFERENCES(2), P, "<http://other/>"), (REFERENCES(2), P, "<http://other/>"), (None, P, ITEMS(1))]
FEED = "change_id long, changed_at timestamp, op string, subject string, predicate string, object string"


def feed(spark, changes):
    return spark.createDataFrame([(i, datetime(2026, 3, 1, 0, i), *c) for i, c in enumerate(changes)], FEED)


def test_changes_without_effect_write_nothing(spark, tmp_out):
    dump, root = triples_df(spark, DUMP), f"{tmp_out}/graph"
    before = bag(store_item_graph(dump, root, *PREFIXES))
    changes = feed(spark, [("add", *DUMP[3]), ("delete", "a", "b", "c"), ("copy", *DUMP[0]), ("delete", None, P, P)])
    assert bag(update_item_graph(dump, changes, root, *PREFIXES)) == before and complete_versions(spark, root) == [1]
    with pytest.raises(FileExistsError):
        store_item_graph(dump, root, *PREFIXES)
