"""Generate a small random shop dataset with every data quality issue that the library must handle.

All data is synthetic, including the deliberately corrupted dates, names and JSON lines.
One bot user generates a third of the events. Amounts are multiples of 0.25, so sums are exact in any order.
"""

import json
from datetime import date
from decimal import Decimal
from random import Random

from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    with_delivery_time,
    event,
    timestamp_at,
    item,
    param,
)

BOT_USER_ID = "9.9"
USER_IDS = [
    None,
    "",
    "1",
    "1.2",
    "Zoë",
    "zoë ",
    "𝒳",
    "ｘ",
    *(f"{i}.7" for i in range(40)),
]

# Days after the first Monday, chosen to cover both window boundaries, month boundaries and weeks with no traffic.
_DAY_OFFSETS = (-2, -1, 0, 1, 6, 7, 28, 29, 59, 60, 76, 77, 90, 91)
_EVENT_GAPS = (0, 0, 0.000001, 1, 1, 20, 59, MINUTE, 5 * MINUTE, HOUR)

_EVENT_NAMES = (
    *["page_view", "view_item"] * 4,
    *["add_to_cart", "purchase"] * 3,
    *["begin_checkout", "experiment_impression"] * 2,
    *(
        "session_start",
        "view_cart",
        "add_shipping_info",
        "add_payment_info",
        "refund",
        "Purchase",
        " view_item",
        "",
    ),
)
_BAD_DATES = ("20201131", "2020-11-05", "202011050", "2020115", "", "a/b=c")
_BLANKS = (None, "", "(not set)")
_SOURCES = (*_BLANKS, "(direct)", "(DIRECT)", "search", "Ärger.example", "news[1]")
_MEDIUMS = (
    *_BLANKS,
    *["cpc", "referral"] * 3,
    *(
        "(none)",
        "organic",
        "Organic ",
        "EMAIL_cpc",
        "sms",
        "paid_social",
        "banner",
        "affiliate",
        "100%",
    ),
)
_PAGES = (
    None,
    "",
    "?q=1",
    "/",
    "/Cart",
    "/cart",
    "/cart?step=2#top",
    "/p/1#a?b",
    "/p/2 ",
    "/p/3?" + "x" * 3000,
)
_TRANSACTION_IDS = (*_BLANKS, "T1", "t1", "T1 ", "T2", "T3")
_AMOUNTS = (None, 0.0, 0.25, 10.0, 10.0, 24.5, 99.75)
_ITEM_NAMES = (
    *_BLANKS,
    " \t",
    "Mug",
    " Mug ",
    "Tea  Pot",
    "Tea\nPot",
    'Say "hi", \\',
    "Cap\r\n",
    " Cap",
    "🎁",
)


def _make_params(rng: Random, session_id: int) -> list | None:
    values_by_key = {
        "ga_session_number": (None, 0, 1, 1, 1, 1, 1, session_id, "2"),
        "session_engaged": (
            0,
            1,
            2,
            "1",
            "0",
            "01",
            " +1 ",
            "1.0",
            "true",
            "",
            "9" * 30,
        ),
        "engagement_time_msec": (None, -250, 250, 61_000),
        "page_location": _PAGES,
        "page_referrer": _PAGES,
        "source": _SOURCES,
        "medium": _MEDIUMS,
        "experiment_id": ("checkout", "checkout", "banner", None),
        "variant_id": ("control", "Control", "b", "", None),
    }
    keys = ["page_location", *rng.choices(list(values_by_key), k=rng.randrange(9))]
    entries = [param(key, rng.choice(values_by_key[key])) for key in keys]
    entries.append(
        param(
            "ga_session_id",
            rng.choices([session_id, str(session_id), None], [30, 1, 1])[0],
        )
    )
    malformed_entries = [
        None,
        param(None, 7),
        {"key": "ga_session_id"},
        param("GA_SESSION_ID", 8),
        param("ga_session_id", -3),
    ]
    entries += rng.sample(malformed_entries, rng.choice([0, 0, 0, 1]))
    rng.shuffle(entries)
    return rng.choices([entries, [], None], [40, 1, 1])[0]


def _items(rng: Random) -> list | None:
    line_items = [
        item(
            rng.choice((*_BLANKS, "A", "a", "B", "C")),
            item_name=rng.choice(_ITEM_NAMES),
            item_brand=rng.choice((None, "Acme")),
            item_category=rng.choice((*_BLANKS, "Home", "home", " Home  Office")),
            item_category2=rng.choice((None, "", "Sale")),
            quantity=rng.choice((None, -1, 0, 1, 3)),
            price=rng.choice(_AMOUNTS),
            item_revenue_in_usd=rng.choice(_AMOUNTS),
        )
        for _ in range(rng.randrange(4))
    ]
    return rng.choices([line_items, [*line_items, None], None], [12, 1, 1])[0]


def _make_event(
    rng: Random, user_id: str | None, session_id: int, offset_seconds: float
) -> dict:
    def maybe_null(value: dict) -> dict | None:
        return value if rng.random() > 0.05 else None

    device = {
        "category": rng.choice((*_BLANKS, "desktop", "desktop", "mobile", "Mobile")),
        "operating_system": rng.choice((None, "One", "Two")),
        "web_info": maybe_null({"browser": rng.choice(("", "Lens"))}),
    }
    ecommerce = {
        "transaction_id": (
            f"R{rng.randrange(60)}"
            if user_id == BOT_USER_ID
            else rng.choice(_TRANSACTION_IDS)
        ),
        "purchase_revenue_in_usd": rng.choice(_AMOUNTS),
        "refund_value_in_usd": rng.choice(_AMOUNTS),
        "total_item_quantity": rng.choice((None, 1, 3)),
        "unique_items": rng.choice((None, 1, 2)),
    }
    traffic_source = {
        "source": rng.choice(_SOURCES),
        "medium": rng.choice(_MEDIUMS),
        "name": rng.choice(("", "Sale_1")),
    }
    row = event(
        rng.choice(_EVENT_NAMES),
        offset_seconds,
        user=user_id,
        event_params=_make_params(rng, session_id),
        event_bundle_sequence_id=rng.choice((None, -1, 1, 1)),
        device=maybe_null(device),
        geo=maybe_null(
            {
                "country": rng.choice((*_BLANKS, "North", "Süd")),
                "region": rng.choice(_BLANKS),
            }
        ),
        traffic_source=maybe_null(traffic_source),
        ecommerce=maybe_null(ecommerce),
        items=_items(rng),
    )
    other_dates = (
        f"{timestamp_at(offset_seconds - 8 * HOUR):%Y%m%d}",
        rng.choice(_BAD_DATES),
    )
    return row | {
        "event_date": rng.choices([row["event_date"], *other_dates], [40, 3, 1])[0]
    }


def _make_session(
    rng: Random, user_id: str | None, session_id: int, num_events: int
) -> list[dict]:
    # Half of the sessions begin just before midnight.
    offset = rng.choice(_DAY_OFFSETS) * DAY + rng.choice((0, 12 * HOUR - 2 * MINUTE))
    return [
        _make_event(
            rng, user_id, session_id, offset := offset + rng.choice(_EVENT_GAPS)
        )
        for _ in range(num_events)
    ]


def _events(rng: Random, num_sessions: int) -> list[dict]:
    rows = []
    for i in range(num_sessions):
        rows += _make_session(
            rng, rng.choice(USER_IDS), rng.randrange(1, 7), rng.randrange(1, 12)
        )
        if i % 10 == 0:
            rows += _make_session(rng, BOT_USER_ID, rng.choice((1, 1, i)), 30)
    rows += rng.sample(rows, len(rows) // 30)
    rng.shuffle(rows)
    return rows


def _make_late_events(rng: Random, existing_events: list[dict]) -> list[dict]:
    rows = _events(rng, 30) + rng.sample(existing_events, 40)
    negative_revenue = {"transaction_id": "N1", "purchase_revenue_in_usd": -5.0}
    rows.append(event("purchase", DAY, user="1.7", ecommerce=negative_revenue))
    return [
        with_delivery_time(row, rng.choice((2, 5, 59.5, 70, 100)) * DAY) for row in rows
    ]


def _make_feed(rng: Random, existing_events: list[dict]) -> list[dict]:
    serialized = [
        json.dumps(row, ensure_ascii=rng.random() < 0.5)
        for row in rng.sample(existing_events, 60)
    ]
    valid_event = event("view_item")
    overrides = (
        {"event_timestamp": None},
        {"event_timestamp": "1604318400000000"},
        {"event_timestamp": 1.5},
        {"event_timestamp": 2**63},
        {"event_date": 20201102},
        {"event_date": None, "event_name": None},
        {"event_name": None},
        {"event_name": 7, "unknown": [1, {}]},
        {"items": "none"},
        {"items": {"item_id": "A"}},
        {"items": [{"quantity": True}]},
        {"geo": []},
        {"geo": ""},
        {"ecommerce": {"purchase_revenue_in_usd": 12}},
        {"ecommerce": {"purchase_revenue_in_usd": "NaN"}},
    )
    valid_json = json.dumps(valid_event)
    malformed = (
        None,
        "",
        " ",
        "null",
        "12",
        '"text"',
        "[]",
        "{}",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json.replace('"', "'"),
    )
    suffixed = (
        f"{valid_json}{suffix}"
        for suffix in (" \t", " x", "]}", f",{valid_json}", valid_json)
    )
    payloads = [
        *serialized,
        *serialized[:3],
        *(json.dumps(valid_event | override) for override in overrides),
        *malformed,
        *suffixed,
    ]
    return [
        {
            "line_id": line_id,
            "file_name": f"feed-{line_id % 2}.json",
            "payload": payload,
        }
        for line_id, payload in enumerate(payloads)
    ]


def _make_amount(rng: Random) -> Decimal | None:
    amount = rng.choice((*_AMOUNTS, -2.5))
    return None if amount is None else Decimal(f"{amount:.2f}")


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rng.sample(rows + rows[::9], len(rows) + len(rows[::9]))


def _make_ledger(rng: Random, existing_events: list[dict]) -> list[dict]:
    transactions = [
        row
        for row in existing_events
        if row["event_name"] in ("purchase", "refund") and row["ecommerce"]
    ]
    order_versions = [
        (order_id, row)
        for order_id, row in enumerate(transactions[:150])
        for _ in range(rng.randrange(3))
    ]
    entries = [
        {
            "entry_id": entry_id,
            "order_id": order_id,
            "transaction_id": row["ecommerce"]["transaction_id"],
            "user_pseudo_id": row["user_pseudo_id"],
            "order_status": rng.choice(
                ("paid", "shipped", "cancelled", "Cancelled", "refunded")
            ),
            "amount_usd": _make_amount(rng),
            "refunded_usd": rng.choice((None, Decimal("0.00"), _make_amount(rng))),
            "changed_at": timestamp_at(
                rng.choice(_DAY_OFFSETS) * DAY + rng.choice((-12, 11.99)) * HOUR
            ),
        }
        for entry_id, (order_id, row) in enumerate(order_versions)
    ]
    return _with_duplicates(rng, entries)


def _make_sign_ins(rng: Random) -> list[dict]:
    pairs = [
        (rng.choice(USER_IDS), rng.choice((None, -1, *range(45)))) for _ in range(80)
    ]
    pairs += [(BOT_USER_ID, account_id) for account_id in range(40, 100)] + pairs[:15]
    sign_ins = [
        {
            "sign_in_id": sign_in_id,
            "user_pseudo_id": user_id,
            "account_id": account_id,
            "consent": rng.choices((True, False, None), (6, 1, 1))[0],
            "signed_in_at": timestamp_at(rng.randrange(2)),
        }
        for sign_in_id, (user_id, account_id) in enumerate(pairs)
    ]
    return _with_duplicates(rng, sign_ins)


def _make_ad_spend(rng: Random) -> list[dict]:
    reports = [
        {
            "ad_id": ad_id,
            "spend_date": timestamp_at(day * DAY).date(),
            "ad_source": rng.choice(_SOURCES),
            "ad_medium": rng.choice(_MEDIUMS),
            "cost_usd": _make_amount(rng),
            "reported_at": timestamp_at((day + lag_days) * DAY),
        }
        for ad_id in range(4)
        for day in _DAY_OFFSETS
        for lag_days in range(rng.randrange(3))
    ]
    return _with_duplicates(rng, reports)


_CHANNEL_RULES = (
    (1, 5, "medium", "contains", "CPC", "Ads"),
    (2, 5, "medium", "prefix", "email", "Mail"),
    (3, 1, "source", "prefix", "äRGER.", "Partner"),
    (4, 1, "source", "contains", "[1]", "News"),
    (5, 2, "medium", "contains", "%", "Percent"),
    (6, 9, "campaign", "equals", "sale_1", "Sale"),
    (7, 0, "Medium", "equals", "cpc", "Unknown field"),
    (8, 0, "medium", "regex", ".*", "Unknown kind"),
    (9, 0, "medium", "contains", None, "No text"),
    (10, 0, None, None, "", "Nothing"),
    (11, 3, "source", "equals", "(NOT SET)", "Untagged"),
)

_FILTERS = (
    {"filter_id": 1},
    {
        "filter_id": 2,
        "start_date": date(2020, 11, 9),
        "end_date": date(2020, 12, 1),
        "channels": [],
    },
    {"filter_id": 3, "start_date": date(2021, 1, 1), "end_date": date(2020, 11, 1)},
    {
        "filter_id": 4,
        "channels": ["Direct", "Direct", None, "referral"],
        "item_categories": ["Home", "(not set)"],
    },
    {"filter_id": 5, "devices": [None], "item_categories": [None]},
    {
        "filter_id": 6,
        "end_date": date(2030, 1, 1),
        "countries": ["Süd"],
        "user_types": ["New Session"],
    },
)

_FUNNELS = (
    ("standard", ["view_item", "add_to_cart", "begin_checkout", "purchase"]),
    ("repeated", ["view_item", "view_item", "add_to_cart", "view_item"]),
    ("long", ["page_view", "view_item", "add_to_cart"] * 8),
    ("unknown event", ["page_view", "wishlist", "purchase"]),
    ("null stage", ["purchase", None, "refund"]),
    ("empty", []),
    ("null", None),
)


def make_messy_inputs(seed: int = 0) -> dict[str, list]:
    """Return rows for every input table, keyed by table name."""
    rng = Random(seed)
    events = _events(rng, 160)
    return {
        "web_events": events,
        "late_events": _make_late_events(rng, events),
        "event_feed": _make_feed(rng, events),
        "order_ledger": _make_ledger(rng, events),
        "sign_ins": _make_sign_ins(rng),
        "ad_spend": _make_ad_spend(rng),
        "channel_rules": list(_CHANNEL_RULES),
        "dashboard_filters": list(_FILTERS),
        "funnel_specs": list(_FUNNELS),
    }
