"""Layer filters and the item graph on a small statement graph with every kind of term."""

from helpers import bag, triples_df

from tripleslice.operators import filters as flt

Q1, Q2, Q3 = "<kg:Q1>", "<kg:Q2>", "<kg:Q3>"
TYPE, LABEL, PROV = "<kg:d/type>", "<rdfs:label>", "<prov:from>"

ROWS = [
    (Q1, TYPE, Q2),  # 1 direct fact
    (Q1, TYPE, Q2),  # 2 duplicate, must survive
    (Q1, LABEL, '"red widget"@en'),  # 3
    (Q1, "<kg:d/size>", '"5"^^<xsd:integer>'),  # 4
    (Q1, "<kg:d/note>", '"<b>bold, \\"quoted\\""'),  # 5 literal that starts like an IRI
    (Q1, "<kg:d/url>", "<ext:page>"),  # 6 external link
    (Q1, "<kg:d/owner>", "_:b1"),  # 7 blank node
    (Q1, "<owl:sameAs>", Q3),  # 8
    (Q1, "<kg:p/a>", "<kg:st/1>"),  # 9
    ("<kg:st/1>", "<kg:pq/by>", Q3),  # 10
    ("<kg:st/1>", "<kg:ps/a>", '"x"'),  # 11
    ("<kg:st/1>", PROV, "<kg:ref/2>"),  # 12
    (Q1, "<kg:p/a>", "<kg:st/2>"),  # 13
    ("<kg:st/2>", PROV, "<kg:ref/1>"),  # 14
    ("<kg:ref/1>", "<kg:pr/in>", Q3),  # 15
    ("<kg:ref/1>", "<kg:pr/url>", "<ext:src1>"),  # 16
    (Q1, "<kg:p/a>", "<kg:st/3>"),  # 17
    ("<kg:st/3>", PROV, "<kg:ref/2>"),  # 18
    ("<kg:ref/2>", "<kg:pr/url>", "<ext:src2>"),  # 19
    (Q2, LABEL, "<ext:name>"),  # 20
    (Q2, TYPE, None),  # 21 null object
]


def rows(*ids):
    return sorted((ROWS[i - 1] for i in ids), key=repr)


def test_match_triples_sets_and_negation(spark):
    df = triples_df(spark, ROWS)
    assert bag(flt.match_triples(df, predicates=[TYPE])) == rows(1, 2, 21)
    assert bag(flt.match_triples(df, subjects=[Q1], exclude_predicates=[TYPE, "<kg:p/a>"])) == rows(3, 4, 5, 6, 7, 8)
    # a negated subject set does not negate the predicate set
    assert bag(flt.match_triples(df, exclude_subjects=[Q1], predicates=[PROV])) == rows(12, 14, 18)
    assert bag(flt.match_triples(df, subjects=[Q2], exclude_objects=[Q2])) == rows(20)
    # empty or missing sets are unconstrained
    assert bag(flt.match_triples(df, subjects=[], predicates=None)) == rows(*range(1, 22))


def test_layer_filters(spark):
    df = triples_df(spark, ROWS)
    assert bag(flt.remove_literals(df)) == rows(1, 2, 6, 8, 9, 10, 12, 13, 14, 15, 16, 17, 18, 19, 20)
    assert bag(flt.remove_externals(df, "kg:")) == rows(1, 2, 8, 9, 10, 12, 13, 14, 15, 17, 18)
    assert bag(flt.extract_externals(df, "kg:")) == rows(6, 16, 19, 20)
    assert bag(flt.extract_labels(df, [LABEL])) == rows(3, 20)
    assert bag(flt.extract_labels(df, [])) == []
    assert bag(flt.extract_non_label_literals(df, [LABEL])) == rows(4, 5, 7, 11)
    assert bag(flt.extract_item_facts(df, "kg:d/", "kg:Q")) == rows(1, 2)
    assert bag(flt.extract_contextual_facts(df, "kg:Q", ["kg:st/", "kg:ref/"])) == rows(
        9, 10, 12, 13, 14, 15, 16, 17, 18, 19
    )
    assert bag(flt.extract_contextual_facts(df, "kg:Q", [])) == []


def test_remove_literals_is_union_of_internal_and_external(spark):
    df = triples_df(spark, [r for r in ROWS if None not in r])
    both = flt.remove_externals(df, "kg:").unionByName(flt.extract_externals(df, "kg:"))
    assert bag(both) == bag(flt.remove_literals(df))


def test_keep_languages(spark):
    df = triples_df(spark, [
        ("a", "p", '"x"@en'), ("a", "p", '"x"@EN-gb'), ("a", "p", '"x"@fr'), ("a", "p", '"x"@de-AT'),
        ("a", "p", '"x"'), ("a", "p", '"5"^^<int>'), ("a", "p", None), ("a", "p", '"x"@english'),
    ])
    kept = [r[2] for r in bag(flt.keep_languages(df, ["en", "de"]))]
    assert sorted(kept, key=repr) == sorted(['"x"@en', '"x"@EN-gb', '"x"@de-AT', '"x"', '"5"^^<int>', None], key=repr)
