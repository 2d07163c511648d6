"""Check the Markov models against brute force: count transitions in SQL and raise their matrix to a high power."""

from collections import Counter
from functools import partial
from random import Random

import numpy as np
import pytest

from shoptrail.operators import attribution, staging
from shoptrail.operators.chains import success_probabilities
from shoptrail.queries.attribution import (
    markov_channel_attribution,
    page_purchase_probability,
)
from shoptrail.queries.catalog import build_sql_statement
from tests.builders import (
    DAY,
    collect_by_key,
    event,
    purchase,
    collect_rows,
    make_shop_tables,
    write_inputs,
)
from tests.compare import run_sql


def count_transitions(query_name, data_dir):
    transitions = collect_rows(run_sql(build_sql_statement(query_name), data_dir))
    visit_counts = Counter()
    for state, _, count in transitions:
        visit_counts[state] += count
    return transitions, visit_counts


def compute_absorption_probabilities(target_state, transitions, visit_counts):
    state_index = {
        state: index for index, state in enumerate([*visit_counts, target_state])
    }
    transition_matrix = np.zeros((len(state_index), len(state_index)))
    transition_matrix[-1, -1] = 1
    for state, next_state, count in transitions:
        if next_state in state_index:
            transition_matrix[state_index[state], state_index[next_state]] = (
                count / visit_counts[state]
            )
    return dict(
        zip(visit_counts, np.linalg.matrix_power(transition_matrix, 2**20)[:, -1])
    )


def assert_page_values(pages, data_dir):
    transitions, visit_counts = count_transitions("page_transitions", data_dir)
    expected = compute_absorption_probabilities("?purchase", transitions, visit_counts)
    pages = pages.toArrow()
    actual = collect_by_key(pages, "page", "purchase_probability")
    assert collect_by_key(pages, "page", "page_views") == visit_counts
    assert actual == pytest.approx(expected, abs=1e-9)
    assert {page for page in actual if actual[page] == 0} == {
        page for page in expected if expected[page] == 0
    }


def test_page_values_match_brute_force(spark, data_dir):
    assert_page_values(page_purchase_probability(spark, data_dir), data_dir)


def write_page_sessions(output_dir, *page_sequences):
    """Write one session per list of pages. A None entry represents a purchase."""
    events = [
        (
            event(at=i, session=session, params={"page_location": page})
            if page
            else purchase("T", at=i, session=session)
        )
        for session, pages in enumerate(page_sequences)
        for i, page in enumerate(pages)
    ]
    return write_inputs(output_dir, web_events=events)


def test_page_values_with_long_paths_cycles_and_solver_restarts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        attribution,
        "success_probabilities",
        partial(success_probabilities, restart_steps=8),
    )
    data_dir = write_page_sessions(
        tmp_path,
        [*(f"/crawl/{i}" for i in range(40)), "/", None],
        ["/a", "/b"] * 15,
        ["/x", "/y", "/z", "/x", "/y", None],
        ["/", "/", "/cart", None],
        ["/cart", "/", "/a"],
        ["/"],
        [
            "/",
            *Random(0).choices(["/trap/1", "/trap/2", "/trap/3", "/trap/4"], k=2000),
            None,
        ],
        ["/help", "/", "/help", "/x"],
    )
    assert_page_values(page_purchase_probability(spark, data_dir), data_dir)


def test_page_values_on_large_site_with_converting_and_non_converting_bots(
    spark, tmp_path
):
    rng = Random(1)
    pages = [f"/page/{i}" for i in range(2_600)]
    bot_paths = [
        rng.choices([f"/robot/{bot_id}/{i}" for i in range(4)], k=5_000)
        for bot_id in range(2)
    ]
    user_paths = (
        [page, *rng.choices(pages[:100], k=2), *[None] * (rng.random() < 0.1)]
        for page in pages * 2
    )
    data_dir = write_page_sessions(
        tmp_path,
        [pages[0], *bot_paths[0], None],
        [pages[1], *bot_paths[1]],
        *user_paths,
    )
    assert_page_values(page_purchase_probability(spark, data_dir), data_dir)


def test_removal_effects_match_brute_force(skewed_spark, data_dir):
    transitions, visit_counts = count_transitions("channel_moves", data_dir)
    channels = [state for state in visit_counts if state != "start"]

    def conversion_rate_without(channel):
        return compute_absorption_probabilities(
            "conversion",
            [row for row in transitions if row[1] != channel],
            visit_counts,
        )["start"]

    effects = {
        channel: 1 - conversion_rate_without(channel) / conversion_rate_without(None)
        for channel in channels
    }
    conversions = sum(
        count for _, next_state, count in transitions if next_state == "conversion"
    )
    expected_credit = {
        channel: conversions * effect / sum(effects.values())
        for channel, effect in effects.items()
    }
    actual = markov_channel_attribution(skewed_spark, data_dir).toArrow()
    assert collect_by_key(actual, "session_channel", "sessions") == {
        channel: visit_counts[channel] for channel in channels
    }
    assert collect_by_key(actual, "session_channel", "removal_effect") == pytest.approx(
        effects
    )
    assert collect_by_key(
        actual, "session_channel", "attributed_conversions"
    ) == pytest.approx(expected_credit)


def build_session_channels(tables):
    return attribution.session_channels(
        staging.stg_events(tables.raw, extra_params=attribution.ORIGIN_PARAMS)
    )


def make_email_event(**kwargs):
    return event(params={"source": "list", "medium": "email"}, **kwargs)


@pytest.mark.parametrize(
    ("other_visit", "expected"),
    [
        (purchase("T1", user="u2"), {"Email": 0, "Direct": 1}),
        (event(user="u2"), {"Email": None, "Direct": None}),
    ],
    ids=["another channel converts", "nothing converts"],
)
def test_removal_effect_of_non_converting_channel(spark, other_visit, expected):
    result_df = attribution.markov_channel_attribution(
        build_session_channels(make_shop_tables(spark, make_email_event(), other_visit))
    )
    assert collect_by_key(result_df, "session_channel", "removal_effect") == expected


def test_last_non_direct_lookback_window_is_exactly_thirty_days(spark):
    purchases = purchase("T1", at=30 * DAY, session=2), purchase(
        "T2", at=30 * DAY + 1e-6, session=2
    )
    tables = make_shop_tables(spark, make_email_event(), *purchases)
    result_df = attribution.session_source_attribution(
        tables.governed_orders, build_session_channels(tables)
    )
    assert collect_by_key(
        result_df, "order_key", "attributed_session_key", "last_non_direct_channel"
    ) == {
        "u1|tx|T1": ("u1.1", "Email"),
        "u1|tx|T2": (None, "Direct"),
    }
