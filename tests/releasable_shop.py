"""Minimal synthetic dataset that can be published as a release: both segments of both comparisons, over two weeks."""

from tests.builders import DAY, event, item, purchase


def _make_session_events(session_number: int, medium: str) -> list[dict]:
    event_kwargs = {
        "at": 7 * DAY * session_number,
        "user": "regular",
        "session": session_number,
        "params": {"ga_session_number": session_number},
        "traffic_source": {"medium": medium},
        "items": [item(item_revenue_in_usd=10.0)],
    }
    funnel_events = [
        event(name, **event_kwargs)
        for name in ("view_item", "add_to_cart", "begin_checkout")
    ]
    return [*funnel_events, purchase(f"R{session_number}", **event_kwargs)]


RELEASABLE_EVENTS = [
    *_make_session_events(1, "cpc"),
    *_make_session_events(2, "referral"),
]
