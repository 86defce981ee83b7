"""Test the generic operators against brute-force results on data with nulls, ties and hot keys."""

import statistics
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from coverlake.operators import counting, dedup, joins
from coverlake.operators.components import connected_components
from coverlake.operators.documents import with_json_object, with_json_fields
from coverlake.operators.merge import MergeRule, diff_snapshots, merge
from tests.odd_rows import BAD_JSON, EDGE_CASE_JSON
from tests.rows import make_df, values


@pytest.fixture
def many_slices(spark):
    """Return a session with AQE coalescing disabled, so small inputs span multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_latest_per_key_does_not_fill_nulls_from_older_rows(spark):
    df = make_df(
        spark,
        "k string, t int, v string",
        [("a", 1, "old"), ("a", 2, None), (None, 1, "x")],
    )
    assert values(dedup.latest_per_key(df, ["k"], ["t"])) == [
        (None, 1, "x"),
        ("a", 2, None),
    ]


def test_lookup_join_matches_null_keys_only_when_enabled(spark):
    df = make_df(spark, "k string", [["a"], ["a"], ["b"], [None]])
    lookup_df = make_df(spark, "k string, v int", [("a", 1), (None, 2), ("", 3)])
    assert values(joins.lookup_join(df, lookup_df, "k"), "v") == [None, None, 1, 1]
    assert values(joins.lookup_join(df, lookup_df, "k", nulls_match=True), "v") == [
        None,
        1,
        1,
        2,
    ]


def test_top_value_counts_breaks_ties_by_value(spark):
    df = make_df(
        spark, "v string", [[v] for v in ("c", "c", "b", "a", None, None, None)]
    )
    top_df = counting.top_value_counts(
        df, {"TWO": (F.col("v"), 2), "ONE": (F.col("v"), 1)}
    )
    assert values(top_df) == [("ONE", "c", 2), ("TWO", "a", 1), ("TWO", "c", 2)]


def test_merge_upserts_maintains_audit_columns_and_ignores_stale_rows(spark):
    schema = "k string, v string, t int, created int, updated int"
    target_df = make_df(spark, schema, [(k, "old", 5, 1, None) for k in "abc"])
    versions = [("a", None, 5), ("b", "late", 4), ("d", "new", 1)]
    source_df = make_df(spark, schema, [(*version, 2, None) for version in versions])
    rule = MergeRule(
        "k", keep=["created"], on_match={"updated": F.lit(2)}, ignore_older=["t"]
    )
    updated = ("a", None, 5, 1, 2)
    inserted = ("d", "new", 1, 2, None)
    unchanged = [("b", "old", 5, 1, None), ("c", "old", 5, 1, None)]
    assert values(merge(target_df, source_df, rule)) == [updated, *unchanged, inserted]


def test_diff_snapshots_distinguishes_null_from_empty_and_skips_ignored_columns(spark):
    schema = "k string, y string, x string, seen int"
    old_df = make_df(
        spark,
        schema,
        [("same", None, "1", 1), ("both", None, "1", 1), ("gone", "", "", 1)],
    )
    new_df = make_df(
        spark,
        schema,
        [("same", None, "1", 2), ("both", "", "2", 2), ("come", "", "", 2)],
    )
    changes_df = diff_snapshots(old_df, new_df, "k", ["seen"])
    assert values(changes_df, "record_key", "change_type", "changed_columns") == [
        ("both", "UPDATE", "x,y"),
        ("come", "INSERT", None),
        ("gone", "DELETE", None),
    ]


def test_connected_components_on_chain_star_and_random_graphs(many_slices):
    rng = Random(3)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(300)]
    edges += [("hub", f"leaf{n}") for n in range(100)]
    edges += [(f"n{rng.randrange(150)}", f"n{rng.randrange(150)}") for _ in range(80)]
    expected: list[set[str]] = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        merged = edge.union(*(group for group in expected if group & edge))
        expected = [*(group for group in expected if not group & edge), merged]

    degenerate_edges = [("loop", "loop"), ("alone", None), ("leaf1", "hub")]
    components_df = connected_components(
        make_df(many_slices, "node string, neighbour string", edges + degenerate_edges)
    )
    nodes_by_component: dict[str, list[str]] = {}
    for node, component in values(components_df, "node", "component"):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == sorted(map(sorted, expected))


def test_with_json_object_parses_only_single_json_objects(spark):
    text_df = make_df(
        spark,
        "text string",
        [[text] for text in (None, "", *BAD_JSON, *EDGE_CASE_JSON)],
    )
    parsed_df = with_json_object(text_df, "object", F.col("text")).filter(
        "object IS NOT NULL"
    )
    assert values(parsed_df, "text") == sorted(EDGE_CASE_JSON)


def test_with_json_fields_unescapes_strings_and_normalizes_numbers(spark):
    expected = {
        '" a\\n\\u00e9"': " a\né",
        '"15.0"': "15.0",
        '"1.5E7"': "1.5E7",
        "12.50": "12.5",
        "1200.00": "1200",
        "-0.0": "0",
        "0.00000001": "0.00000001",
        "1.5e1": "15",
        "1.25E-7": "0.000000125",
        "-2e20": "-200000000000000000000",
        "123456789012345678901234567890": "123456789012345678901234567890",
        "true": "true",
        '[1, {"a": null}]': '[1,{"a":null}]',
        "null": None,
    }
    df = make_df(spark, "written string", [[value] for value in expected])
    parsed_df = with_json_object(df, "object", F.format_string('{"m": %s}', "written"))
    fields_df = with_json_fields(parsed_df, "object", {"member": ["m"]})
    assert dict(values(fields_df, "written", "member")) == expected
