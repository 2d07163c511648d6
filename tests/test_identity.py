from collections import defaultdict
from itertools import pairwise
from random import Random

from shoptrail.operators.components import connected_components
from shoptrail.operators.identity import stitch_identities
from shoptrail.operators.skew import MAX_ROWS_PER_TASK_KEY
from tests.builders import collect_by_key, make_df, timestamp_at


def brute_force_components(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_connected_components_handles_long_chains_and_hubs_across_batches(spark):
    rng = Random(0)
    chain_edges = pairwise(rng.sample(range(1000), 1000))
    hub_edges = [(-1, leaf) for leaf in range(2000, 2600)]
    random_edges = [
        (rng.randrange(3000, 3600), rng.randrange(3000, 3600)) for _ in range(280)
    ]
    edges = [
        *chain_edges,
        *hub_edges,
        *random_edges,
        *random_edges[:9],
        (5000, 5000),
        (2**63 - 1, -(2**63)),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    session.conf.set(MAX_ROWS_PER_TASK_KEY, 50)
    components_df = connected_components(make_df(session, "a LONG, b LONG", edges))
    nodes_by_component = defaultdict(set)
    for node, component_id in collect_by_key(
        components_df, "node", "component"
    ).items():
        nodes_by_component[component_id].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == brute_force_components(
        edges
    )


def test_identity_stitching_uses_only_latest_consent(spark):
    attempts = [
        ("phone", 7, True),
        ("tablet", 7, False),
        ("tablet", 7, True),
        ("tablet", 3, True),
        ("kiosk", 3, True),
        ("kiosk", 3, None),
        ("7", 9, True),
        ("failed", None, True),
    ]
    sign_ins_df = make_df(
        spark,
        "sign_ins",
        [(i, *attempt, timestamp_at(0)) for i, attempt in enumerate(attempts)],
    )
    customers = collect_by_key(
        stitch_identities(sign_ins_df),
        "user_pseudo_id",
        "customer_id",
        "browsers",
        "accounts",
    )
    assert customers == {"phone": (3, 2, 2), "tablet": (3, 2, 2), "7": (9, 1, 1)}
