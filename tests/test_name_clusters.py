"""Tests for connected components and fuzzy name matching. The misspelled names are synthetic."""

import random

from jobmill.operators import components
from jobmill.operators.name_clusters import cluster_company_names
from jobmill.queries.employers_sql import COMPANY_NAME_CLUSTERS
from jobmill.sources.tables import load
from tests.support import assert_matches_sql, make_df, posting, write_data_dir


def test_connected_components_converges_quickly_on_chain_and_star_graphs(
    spark, monkeypatch
):
    chain = [(node, node + 1) for node in range(2000)]
    star = [(5000, leaf) for leaf in range(5001, 6000)]
    edges_df = make_df(
        spark, [*chain, *star, (9000, 9001), (9001, 9000)], "node long, neighbour long"
    )
    calls, original_shrink = [], components._shrink
    monkeypatch.setattr(
        components, "_shrink", lambda *args: calls.append(1) or original_shrink(*args)
    )

    nodes_by_component = {}
    for node, component in components.connected_components(edges_df).collect():
        nodes_by_component.setdefault(component, []).append(node)
    expected = [list(range(2001)), list(range(5000, 6000)), [9000, 9001]]
    assert sorted(map(sorted, nodes_by_component.values())) == expected
    assert len(calls) <= 10


def test_maps_similar_names_to_canonical_company(spark):
    expected = {
        "NORTHWIND FOODS": "NORTHWIND FOODS",
        "NORTH WIND FOODS.": "NORTHWIND FOODS",
        "ORTHWIND FOODS": "NORTHWIND FOODS",
        "NORTHWIND FOODZ": "NORTHWIND FOODS",
        "NORTHWIND GOODZ": "NORTHWIND FOODS",
        "NORTHWIND FODOS": "NORTHWIND FODOS",
        "ABCDEFGHIJ": "ABCDEFGHIJ",
        "ABCDEFGHI": "A.B.C.DEFGHI",
        "A.B.C.DEFGHI": "A.B.C.DEFGHI",
    }
    rows = [
        posting(postedcompany_name=name)
        for name in [*expected, "northwind foods", "", None]
    ]
    postings_df = make_df(spark, rows, "postings_raw")
    clusters_df = cluster_company_names(postings_df).select(
        "company", "canonical_company"
    )
    assert dict(clusters_df.collect()) == expected


def test_clusters_of_near_duplicate_names_match_all_pairs_comparison(spark, tmp_path):
    rng = random.Random(4)
    names = [
        "".join(rng.choices("AAAABBBB .", k=rng.randint(10, 16))) for _ in range(700)
    ]
    input_dir = write_data_dir(
        tmp_path, postings_raw=[posting(postedcompany_name=n) for n in names]
    )
    clusters_df = cluster_company_names(load(spark, input_dir, "postings_raw"))
    assert_matches_sql(clusters_df, COMPANY_NAME_CLUSTERS, input_dir)
