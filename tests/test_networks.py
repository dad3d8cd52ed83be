"""Compare graph and overlap operators with brute-force results on inputs with hubs, duplicate sets and long chains."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise
from pathlib import Path
from random import Random
from urllib.parse import urlsplit

import pytest

from chartledger.learning.recommendations import mine_association_rules, recommend
from chartledger.model import ARTISTS
from chartledger.operators import graph, overlap
from chartledger.operators.strength import fit_strengths
from chartledger.queries import models, models_sql
from chartledger.reports import network
from chartledger.runtime.scratch import scratch_scope
from tests.support import assert_same_rows, day, make_df, run_sql, write_tables


@pytest.fixture(scope="module")
def sets() -> dict[str, set[str]]:
    rng = Random(0)
    sets_by_owner = {}
    for i in range(120):
        hubs = {
            hub
            for hub, probability in (("hub", 0.7), ("second hub", 0.3))
            if rng.random() < probability
        }
        sets_by_owner[f"set {i}"] = hubs | {
            f"e{rng.randrange(25)}" for _ in range(rng.choice([1, 1, 2, 3, 6]))
        }
    sets_by_owner |= {f"copy {i}": {"hub", "e1", "e2"} for i in range(15)}
    return sets_by_owner | {
        "all": set().union(*sets_by_owner.values()),
        "nearly all": {f"e{n}" for n in range(17)},
        "alone": {"x"},
    }


def make_membership_df(spark, sets_by_owner, schema="owner STRING, element STRING"):
    return make_df(
        spark,
        schema,
        [
            (owner, element)
            for owner, elements in sets_by_owner.items()
            for element in elements
        ],
    )


def pairs(sets_by_owner):
    for a, b in combinations(sorted(sets_by_owner), 2):
        yield a, b, len(sets_by_owner[a] & sets_by_owner[b]), len(
            sets_by_owner[a] | sets_by_owner[b]
        )


@pytest.mark.parametrize("at_least", [2, 3])
def test_overlapping_sets_match_brute_force_across_tiles(
    spark, sets, monkeypatch, at_least
):
    monkeypatch.setattr(overlap, "OWNERS_PER_TILE", 7)
    expected = [
        (a, b, shared_count)
        for a, b, shared_count, _ in pairs(sets)
        if shared_count >= at_least
    ]
    assert_same_rows(
        overlap.find_overlapping_sets(make_membership_df(spark, sets), at_least),
        expected,
    )


@pytest.mark.parametrize(
    "threshold, min_size, rows_per_band",
    [(Fraction(3, 5), 1, 3), (Fraction(1, 4), 3, 1), (Fraction(1), 2, 5)],
)
def test_lsh_finds_all_similar_sets_with_enough_bands(
    spark, sets, threshold, min_size, rows_per_band
):
    eligible_sets = {
        owner: elements for owner, elements in sets.items() if len(elements) >= min_size
    }
    expected = [
        (a, b, shared_count, shared_count / union_size)
        for a, b, shared_count, union_size in pairs(eligible_sets)
        if shared_count >= threshold * union_size
    ]
    result_df = overlap.find_similar_sets(
        make_membership_df(spark, sets),
        threshold,
        min_size,
        rows_per_band=rows_per_band,
    )
    assert_same_rows(result_df, expected)


def test_default_lsh_bands_give_high_recall_at_threshold(spark):
    memberships_df = spark.range(2000).selectExpr(
        "id AS owner", "explode(sequence(id % 2, id % 2 + 3)) AS offset"
    )
    memberships_df = memberships_df.selectExpr(
        "owner", "owner div 2 * 10 + offset AS element"
    )
    assert (
        overlap.find_similar_sets(memberships_df, Fraction(3, 5))
        .filter("similarity = 0.6")
        .count()
        >= 980
    )


def test_element_shared_by_all_sets_does_not_cause_join_explosion(spark):
    """A self-join on the common element would produce five billion pairs."""
    memberships_df = spark.range(100_000).selectExpr(
        "id AS owner", "explode(array(-1, id div 2)) AS element"
    )
    assert overlap.find_overlapping_sets(memberships_df, 2).count() == 50_000
    assert overlap.find_similar_sets(memberships_df, Fraction(3, 5)).count() == 50_000


@pytest.mark.parametrize("hub_owners", [13, 64])
def test_similar_artists_match_brute_force(spark, sets, monkeypatch, hub_owners):
    monkeypatch.setattr(overlap, "HUB_OWNERS", hub_owners)
    candidates = defaultdict(list)
    for a, b, shared_count, union_size in pairs(sets):
        for name, neighbour in ((a, b), (b, a)) if shared_count else ():
            candidates[name].append(
                (-shared_count / union_size, -shared_count, neighbour)
            )
    expected = [
        (name, position, neighbour, -neg_shared_count, -neg_similarity)
        for name, neighbours in candidates.items()
        for position, (neg_similarity, neg_shared_count, neighbour) in enumerate(
            sorted(neighbours)[:5], start=1
        )
    ]
    assert_same_rows(
        network.find_similar_artists(
            make_membership_df(spark, sets, "name STRING, tag STRING")
        ),
        expected,
    )


@pytest.mark.parametrize("hub_owners", [1, 13])
def test_recommendations_match_sql_when_hubs_link_tags(
    spark, sets, monkeypatch, tmp_path, hub_owners
):
    monkeypatch.setattr(overlap, "HUB_OWNERS", hub_owners)
    charts = {tag: names | {f"only in {tag}"} for tag, names in sets.items()}
    rows = [
        {"name": name, "tag": tag, "rank": 1, "stats_date": day(1)}
        for tag in charts
        for name in charts[tag]
    ]
    data_dir = write_tables(tmp_path, {ARTISTS.staging_table: rows})
    assert_same_rows(
        models.tag_recommendation(spark, data_dir),
        run_sql(data_dir, models_sql.TAG_RECOMMENDATION),
    )


def generate_graph_edges(chain_length: int) -> list[tuple[int, int]]:
    rng = Random(1)
    chain = rng.sample(range(1000, 2000), chain_length)
    return [
        *pairwise(chain),
        *((rng.randrange(60), rng.randrange(60)) for _ in range(50)),
    ]


def distances(edges) -> dict[int, tuple[int, int]]:
    neighbours, visited = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(neighbours):
        hops, frontier = 0, {root} - set(visited)
        while frontier:
            visited |= dict.fromkeys(frontier, (root, hops))
            hops, frontier = hops + 1, {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - set(visited)
    return visited


def test_connected_components_of_long_chain(spark):
    edges = generate_graph_edges(300)
    expected = [(node, root) for node, (root, hops) in distances(edges).items() if hops]
    with scratch_scope(spark):
        roots_df = graph.find_component_roots(make_df(spark, "a INT, b INT", edges))
        assert_same_rows(roots_df, expected)
        assert (
            len(
                list(Path(urlsplit(roots_df.inputFiles()[0]).path).parents[1].iterdir())
            )
            == 1
        )


def test_hop_distances_are_shortest_path_lengths_to_root(spark, monkeypatch):
    monkeypatch.setattr(graph, "_TABLES_PER_UNION", 4)
    edges = generate_graph_edges(17)
    node_distances = distances(edges)
    edges_df = graph.symmetrize_edges(make_df(spark, "a INT, b INT", edges))
    roots_df = make_df(
        spark, "node INT", [(root,) for root, _ in node_distances.values()]
    )
    hops_df = graph.compute_hop_distances(
        roots_df, lambda nodes_df: graph.follow(nodes_df, edges_df)
    )
    assert_same_rows(
        hops_df, [(node, hops) for node, (_, hops) in node_distances.items()]
    )


def test_tag_families_match_brute_force_when_hubs_link_tags(spark, sets, monkeypatch):
    monkeypatch.setattr(overlap, "HUB_OWNERS", 12)
    charts = {tag: names for tag, names in sets.items() if "all" not in tag}
    tag_distances = distances(
        [(tag, tag) for tag in charts]
        + [(a, b) for a, b, shared_count, _ in pairs(charts) if shared_count >= 3]
    )
    sizes = Counter(root for root, _ in tag_distances.values())
    expected = [
        (tag, root, sizes[root], hops) for tag, (root, hops) in tag_distances.items()
    ]
    assert_same_rows(
        network.find_tag_families(
            make_membership_df(spark, charts, "tag STRING, name STRING")
        ),
        expected,
    )


def test_hub_tags_do_not_cause_join_explosion(spark):
    """Each artist also shares a small tag with nine others. An all-pairs join would produce 400 million rows."""
    tag_expr = "explode(array('big', 'huge', string(id div 10))) AS tag"
    memberships_df = spark.range(20_000).selectExpr("string(id) AS name", tag_expr)
    overlaps = overlap.find_condensed_overlaps(
        memberships_df.toDF("owner", "element"), 2
    )
    assert [df.count() for df in overlaps] == [9 * 20_000, 20_000, 1]
    assert (
        network.find_similar_artists(memberships_df).filter("similarity = 1").count()
        == 5 * 20_000
    )


def test_hub_artists_do_not_cause_join_explosion(spark):
    name_expr = "explode(array('x', 'y', 'z', string(id div 2))) AS name"
    memberships_df = spark.range(20_000).selectExpr("string(id) AS tag", name_expr)
    families_df = (
        network.find_tag_families(memberships_df)
        .groupBy("family", "family_size", "hops")
        .count()
    )
    assert_same_rows(families_df, [("0", 20_000, 0, 1), ("0", 20_000, 1, 19_999)])
    rules = mine_association_rules(memberships_df)
    assert [df.count() for df in rules] == [20_000, 20_000, 1]
    assert_same_rows(
        recommend(memberships_df, rules).groupBy("score").count(),
        [(3 / 14, 5 * 10_000)],
    )


def test_strengths_from_chart_summaries_match_full_pairwise_fit(spark):
    rng = Random(2)
    rankings = [("long", f"n{i}", rng.randrange(150)) for i in range(200)]
    rankings += [("short", f"n{i}", i) for i in range(195, 203)]
    rankings += [("long", f"m{i}", 70) for i in range(15)]
    rankings += [("all tied", f"t{i}", 1) for i in range(20)]
    games = {name: [] for _, name, _ in rankings}
    for (tag_a, a, rank_a), (tag_b, b, rank_b) in combinations(rankings, 2):
        if tag_a == tag_b and rank_a != rank_b:
            games[a].append((b, rank_a < rank_b))
            games[b].append((a, rank_b < rank_a))
    wins = {name: sum(won for _, won in results) for name, results in games.items()}
    strengths = dict.fromkeys(games, 1.0)
    for _ in range(4):
        strengths = {
            name: (wins[name] + 1)
            / (
                2 / (strength + 1)
                + sum(
                    1 / (strength + strengths[opponent]) for opponent, _ in games[name]
                )
            )
            for name, strength in strengths.items()
        }

    fitted_df = fit_strengths(
        make_df(spark, "tag STRING, name STRING, rank INT", rankings), iterations=4
    )
    assert_same_rows(
        fitted_df,
        [(name, len(games[name]), wins[name], strengths[name]) for name in games],
    )
