"""Tests for graph algorithms, using brute-force references and worst-case graph topologies."""

import itertools
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    left,
    lit,
    pmod,
    sequence,
    when,
)

from tests.builders import HOUR_MS, make_review, reviews, create_df
from tests.compare import assert_same_rows, get_query_plan, collect_rows, run_sql
from truestars.graph.communities import _CommunitySearch, detect_communities
from truestars.graph.components import connected_components
from truestars.graph.core import compute_k_core
from truestars.graph.links import ReviewGraph
from truestars.graph.overlap import find_similar_products
from truestars.graph.overlap_join import OverlapJoin
from truestars.graph.rings import (
    find_lockstep_pairs,
    find_ring_members,
    build_spanning_edges,
)
from truestars.plans.estimates import approx_reviewer_overlap
from truestars.plans.statements import statement


def build_graph(spark, edges):
    return ReviewGraph.of_reviews(
        create_df(spark, "user_id string, parent_asin string", edges)
    )


@pytest.mark.parametrize("crowd_factor", [0, 1, 1000])
def test_overlap_join_matches_brute_force_for_each_strategy(spark, crowd_factor):
    rng = random.Random(crowd_factor)
    rows = {
        (int(80 * rng.random() ** 2), int(60 * rng.random() ** 3)) for _ in range(600)
    }
    items = defaultdict(set)
    for owner, item in rows:
        items[owner].add(item)
    memberships_df = create_df(spark, "owner long, item long", rows)
    totals_df = memberships_df.groupBy("owner").agg(count("*").alias("total"))
    assert_same_rows(
        OverlapJoin(memberships_df, crowd_factor).pairs(totals_df),
        [
            (a, b, len(items[a] & items[b]), len(items[a]), len(items[b]))
            for a, b in combinations(sorted(items), 2)
            if len(items[a] & items[b]) >= 3
        ],
    )


def test_two_hot_items_do_not_generate_all_candidate_pairs(spark):
    owner = col("id").alias("owner")
    items = array(lit(-1), lit(-2), floor(col("id") / 2))
    memberships_df = spark.range(60_000).select(owner, explode(items).alias("item"))
    assert OverlapJoin(memberships_df).candidates().count() == 30_000


@pytest.mark.parametrize("crowd_factor", [0, 2])
def test_overlap_join_excludes_pairs_within_same_group(
    spark, as_if_large, crowd_factor
):
    rng = random.Random(crowd_factor)
    items = {
        owner: set(rng.sample(range(12), rng.randint(2, 8))) for owner in range(40)
    }
    group_by_owner = {owner: rng.choice([-1, -1, -2, owner]) for owner in items}
    rows = [
        (owner, item, group_by_owner[owner]) for owner in items for item in items[owner]
    ]
    pairs_df = OverlapJoin(
        create_df(spark, "owner long, item long, group long", rows), crowd_factor
    ).ties()
    assert_same_rows(
        pairs_df.select(
            least("smaller", "larger"), greatest("smaller", "larger"), "shared"
        ),
        [
            (a, b, len(items[a] & items[b]))
            for a, b in combinations(items, 2)
            if len(items[a] & items[b]) >= 3 and group_by_owner[a] != group_by_owner[b]
        ],
    )


def brute_force_rings(events):
    """Return (user, ring, size) per ring member by comparing all (user, product, hour) events."""
    shared_products = defaultdict(set)
    for (a, product, hour), (b, other_product, other_hour) in combinations(
        sorted(events), 2
    ):
        if a != b and product == other_product and abs(hour - other_hour) <= 72:
            shared_products[a, b].add(product)
    ring_by_user = {user: {user} for user, _, _ in events}
    for (a, b), products in shared_products.items():
        if len(products) >= 3:
            merged = ring_by_user[a] | ring_by_user[b]
            ring_by_user |= dict.fromkeys(merged, merged)
    return [
        (user, min(ring), len(ring))
        for user, ring in ring_by_user.items()
        if len(ring) >= 3
    ]


def test_ring_members_match_brute_force(spark, as_if_large):
    rng = random.Random(5)
    events = [
        (f"{cohort} {user}", product, 1000 + 400 * cohort + rng.randrange(span_hours))
        for cohort, span_hours in enumerate([1, 60, 150, 300, 500, 900])
        for user in range(25)
        for product in rng.choices("PQRSTUV", k=rng.randint(2, 7))
    ]
    events += [
        (f"chain {n}", product, 9000 + 72 * n) for n in range(6) for product in "PQR"
    ]
    events += [
        (f"apart {n}", product, 9900 + 73 * n) for n in range(6) for product in "PQR"
    ]
    rows = [
        make_review(0, product, user, timestamp=hour * HOUR_MS)
        for user, product, hour in events
    ]
    rows += [
        make_review(0, product, None, timestamp=1000 * HOUR_MS)
        for product in [*"PQR", None]
    ]
    expected = brute_force_rings(events)
    assert len({ring for _, ring, _ in expected}) > 3
    assert_same_rows(find_ring_members(reviews(spark, rows), min_crowd=4), expected)


def test_spanning_edge_count_is_linear_in_account_count(spark):
    """The accounts share no single time bucket, and pairing them all would yield millions of edges."""
    account = floor(col("id") / 4).cast("string")
    product = (col("id") % 4).cast("string")
    template_df = reviews(spark, [make_review(0, "P", "u")]).drop(
        "user_id", "parent_asin", "timestamp"
    )
    reviews_df = template_df.withColumn(
        "id", explode(sequence(lit(0), lit(4 * 6000 - 1)))
    ).withColumns(
        {
            "user_id": account,
            "parent_asin": product,
            "timestamp": pmod(F.hash("id"), 100) * HOUR_MS,
        }
    )
    edges = collect_rows(build_spanning_edges(reviews_df))
    assert len(edges) == 6000 - 1
    assert len({user for edge in edges for user in edge}) == 6000


def test_lockstep_requires_review_pair_within_time_window(spark):
    hours_by_user = {
        "a": [100],
        "on the limit": [172],
        "around": [27, 173.001],
        "twice": [28, 28],
    }
    rows = [
        make_review(0, product, user, timestamp=round(hour * HOUR_MS))
        for user, hours in hours_by_user.items()
        for hour in hours
        for product in "PQR"
    ]
    rows += [
        make_review(0, product, "two products", timestamp=100 * HOUR_MS)
        for product in "PPQ"
    ]
    assert_same_rows(
        find_lockstep_pairs(reviews(spark, rows)).select(
            "user_a", "user_b", "shared_products"
        ),
        [
            ("a", "on the limit", 3),
            ("a", "twice", 3),
            ("around", "on the limit", 3),
            ("around", "twice", 3),
        ],
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(200, n) for n in range(201, 300)]
        + [(400, 401)]
    )
    members = defaultdict(set)
    for node, component in collect_rows(
        connected_components(create_df(spark, "a long, b long", edges))
    ):
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        set(range(151)),
        set(range(200, 300)),
        {400, 401},
    ]


def test_k_core_prunes_dangling_path_until_convergence(spark):
    cycle_edges = [(user, product) for user in "ab" for product in "ab"]
    path_edges = [("t0", "a")] + [
        (f"t{n + step}", f"p{n}") for n in range(5) for step in (0, 1)
    ]
    assert_same_rows(
        compute_k_core(
            build_graph(spark, cycle_edges + path_edges + [(None, "a"), ("a", "a")]),
            min_degree=2,
        ),
        [(node_type, node, 2) for node_type in ("user", "product") for node in "ab"],
    )
    assert compute_k_core(build_graph(spark, cycle_edges)).isEmpty()


def test_finds_similar_products_with_large_reviewer_sets(spark):
    edges = [
        (f"user {pair}/{n}", f"{pair}{suffix}")
        for pair in range(20)
        for suffix, start in (("a", 0), ("b", 300), ("c", 900))
        for n in range(start, start + 700)
    ]
    edges += [("everywhere", product) for _, product in edges] + [
        (None, "0a"),
        ("x", None),
    ]
    assert_same_rows(
        find_similar_products(build_graph(spark, edges)),
        [(f"{pair}a", f"{pair}b", 401 / 1001) for pair in range(20)],
    )


def test_similar_products_agree_with_exact_overlap(spark, sample_tables):
    _, pairs = run_sql(statement("product_reviewer_overlap"), sample_tables)
    exact = {
        (a, b, j)
        for a, b, _, size_a, size_b, j in pairs
        if j >= 0.3 and min(size_a, size_b) >= 5
    }
    approximate = set(collect_rows(approx_reviewer_overlap(spark, sample_tables)))
    assert approximate <= exact
    assert len(approximate) >= 0.95 * len(exact) > 0


def test_recovers_planted_communities_despite_hub_product(spark):
    rng = random.Random(3)
    edges = [
        (f"{group} user {user}", f"{group} product {product}")
        for group in range(8)
        for user in range(30)
        for product in rng.sample(range(10), 4)
    ]
    edges += [(user, "best-seller") for user, _ in edges] + [(None, "x"), ("", "")]
    nodes = detect_communities(build_graph(spark, edges)).toArrow().to_pylist()
    groups_by_community = defaultdict(set)
    for node in nodes:
        if node["node_id"] != "best-seller":
            groups_by_community[node["community_id"]].add(node["node_id"][:1])
    assert len(nodes) == 8 * 40 + 3
    assert sorted(map(sorted, groups_by_community.values())) == [
        [""],
        *[[str(group)] for group in range(8)],
    ]
    assert min(node["community_internal_share"] for node in nodes) > 0.5


def test_communities_keep_merging_while_modularity_improves(spark):
    """Each group's 32 products are connected in pairs, more weakly in fours, and so on."""
    edges = []
    for group, (level, weight) in itertools.product("ab", enumerate([12, 8, 5, 3, 2])):
        for start, i in itertools.product(range(0, 32, 2 << level), range(weight)):
            first = start + i % (1 << level)
            user = f"{group} {level} {start} {i}"
            edges += [
                (user, f"{group}{first}"),
                (user, f"{group}{first + (1 << level)}"),
            ]
    # Pad the graph so that even the weakest connections exceed the weight expected by chance.
    edges += [(f"other {n}", "other") for n in range(200_000)]
    nodes_df = detect_communities(build_graph(spark, edges), min_gain=1e-9)
    sizes_df = nodes_df.select(
        left("community_id", lit(1)), "community_products"
    ).distinct()
    assert_same_rows(sizes_df, [("a", 32), ("b", 32), ("o", 1)])


def test_single_pass_community_weights_match_edge_counts(spark, as_if_large):
    rng = random.Random(5)
    edges = {(f"u{rng.randrange(60)}", f"p{rng.randrange(30)}") for _ in range(200)}
    edges |= {("hub", f"p{n}") for n in range(30)}
    search = _CommunitySearch(build_graph(spark, edges))
    products_df = search.each_product_alone().withColumn(
        "community", col("community") % 4
    )
    endpoints_df = search.link_ends(search.choose("user_id", products_df), products_df)
    counts = Counter(collect_rows(endpoints_df.select("of_user", "of_product")))
    pairs = {tuple(sorted(pair)) for pair in counts}
    assert_same_rows(
        search.ties(products_df).drop("gain"),
        [(a, b, counts[a, b], counts[b, a]) for a, b in pairs],
    )


def test_cached_edges_are_not_reshuffled(spark, as_if_large):
    product = when(col("id") % 3 == 0, -1).otherwise(col("id") % 7000)
    edges_df = spark.range(50_000).select(
        (col("id") % 9001).alias("user_id"), product.alias("parent_asin")
    )
    graph = ReviewGraph.of_reviews(edges_df)
    degrees_df = graph.links.groupBy("parent_asin").count()
    expected = collect_rows(graph.gather("user_id", degrees_df, reach=F.sum("count")))
    with graph.pinned():
        assert_same_rows(
            graph.gather("user_id", degrees_df, reach=F.sum("count")), expected
        )
        joined_df = graph.attach("parent_asin", degrees_df)
        assert (
            "Exchange"
            not in get_query_plan(joined_df).partition("InMemoryTableScan")[0]
        )
    assert "InMemory" not in get_query_plan(graph.attach("parent_asin", degrees_df))
