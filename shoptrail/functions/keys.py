"""Key and bucket expressions for sessions and orders. A key is null if any required component is null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, lit, nvl2, pmod

# Persisted state is partitioned by these bucket counts, so changing them requires a new warehouse.
_SESSION_BUCKETS = 128
_USER_BUCKETS = 16


def session_key() -> Column:
    """Build the composite session key. It includes the user id because session ids are only unique per browser."""
    return expr("concat(user_pseudo_id, '.', ga_session_id)")


def session_id_from_key() -> Column:
    """Extract the session id from the end of `session_key`."""
    return expr("bigint(substring_index(session_key, '.', -1))")


def session_bucket() -> Column:
    """Return the partition bucket for a session's state.

    A session id is usually the start time in epoch seconds, so sessions from the same day share a bucket and late
    events touch few partitions. Other ids still work, but do not benefit from this locality.
    """
    return pmod(floor(session_id_from_key() / 86_400), lit(_SESSION_BUCKETS)).cast(
        "int"
    )


def user_bucket() -> Column:
    """Return the hash partition bucket for a user's order state."""
    return pmod(F.hash("user_pseudo_id"), lit(_USER_BUCKETS))


def transaction_order_key() -> Column:
    """Build an order key from the user and transaction ids, since transaction ids are not unique across users."""
    return expr("concat(user_pseudo_id, '|tx|', transaction_id)")


def order_key() -> Column:
    """Build the order key. A session's purchases that have no transaction id are treated as one order."""
    fallback = expr("concat(session_key, '|purchase-session-fallback')")
    return nvl2("transaction_id", transaction_order_key(), fallback)


def order_key_source() -> Column:
    """Return a label indicating whether `order_key` uses the transaction id or the session fallback."""
    return expr(
        "if(transaction_id IS NULL, 'purchase_session_fallback', 'customer_transaction_id')"
    )
