"""Classify traffic into marketing channels using an ordered list of rules. The first matching rule applies."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import eq, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_set,
    contains,
    explode,
    expr,
    length,
    lit,
    lower,
    startswith,
    struct,
    when,
)

from shoptrail.operators.skew import lookup_join
from shoptrail.sources.scratch import materialize

OTHER = "Other"

MATCHERS: Mapping[str, Callable[[Column, Column], Column]] = {
    "equals": eq,
    "prefix": startswith,
    "contains": contains,
}

# Maps each rule field to its session column.
FIRST_TOUCH_FIELDS = {
    "source": "acquisition_source",
    "medium": "acquisition_medium",
    "campaign": "acquisition_campaign",
}


@dataclass(frozen=True)
class ChannelRule:
    """A case-insensitive rule that matches when `field` equals, starts with or contains a literal in `texts`."""

    channel: str
    field: str
    kind: str
    texts: tuple[str, ...]


# The standard channel grouping, in order of precedence. "sm" is a substring match, so "sms" is Organic Social.
STANDARD_RULES = (
    ChannelRule("Direct", "source", "equals", ("(direct)",)),
    ChannelRule("Direct", "medium", "equals", ("(none)",)),
    ChannelRule("Email", "medium", "contains", ("email", "e-mail", "e_mail")),
    ChannelRule(
        "Paid Search", "medium", "contains", ("cpc", "ppc", "paidsearch", "paid_search")
    ),
    ChannelRule("Organic Search", "medium", "equals", ("organic",)),
    ChannelRule(
        "Paid Social",
        "medium",
        "contains",
        ("paid_social", "paidsocial", "social_paid"),
    ),
    ChannelRule("Organic Social", "medium", "contains", ("social", "sm")),
    ChannelRule("Display", "medium", "contains", ("display", "cpm", "banner")),
    ChannelRule("Referral", "medium", "equals", ("referral",)),
    ChannelRule("Affiliates", "medium", "contains", ("affiliate",)),
)


def classify_channel(
    df: DataFrame,
    rules: Sequence[ChannelRule] = STANDARD_RULES,
    fields: Mapping[str, str] = FIRST_TOUCH_FIELDS,
    name: str = "acquisition_channel",
) -> DataFrame:
    """Add each row's channel as the column `name`. `fields` maps rule fields to input columns."""
    lowercase_columns = {f"_{rule.field}": lower(fields[rule.field]) for rule in rules}
    channel = when(lit(False), None)
    for rule in rules:
        value, matcher = col(f"_{rule.field}"), MATCHERS[rule.kind]
        channel = channel.when(
            reduce(or_, (matcher(value, lower(lit(text))) for text in rule.texts)),
            rule.channel,
        )
    return (
        df.withColumns(lowercase_columns)
        .withColumn(name, channel.otherwise(OTHER))
        .drop(*lowercase_columns)
    )


def classify_channel_by_rules(sessions: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Return the id and channel of each session's best matching rule from a user-defined rule table of any size.

    The lowest priority value takes precedence, with ties broken by lowest id. Rules with null text or an unknown
    field or kind are ignored. Rules are evaluated once per distinct origin, and the results are joined back.
    """
    valid_rules = rule_table.filter(
        col("match_field").isin(*FIRST_TOUCH_FIELDS)
        & col("match_kind").isin(*MATCHERS)
        & col("match_text").isNotNull()
    )
    origin = struct(
        *(lower(column).alias(field) for field, column in FIRST_TOUCH_FIELDS.items())
    )
    sessions = materialize(sessions.select("session_key", origin.alias("origin")))
    best_matches = materialize(
        _best_matching_rules(sessions.select("origin").distinct(), valid_rules)
    )
    return lookup_join(sessions, best_matches, ["origin"], "left").selectExpr(
        "session_key",
        "winner.rule_id",
        f"coalesce(winner.channel, '{OTHER}') AS channel",
    )


def _best_matching_rules(origins: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence matching rule, as `winner`, for each `origin` that has a match.

    Each value is exploded into the substrings that a rule could equal, so that matching becomes an equi-join.
    """
    match_keys = ["match_field", "match_kind"]
    patterns = rules.groupBy(*match_keys, lower("match_text").alias("piece")).agg(
        F.min(struct("rule_priority", "rule_id", "channel")).alias("rule")
    )
    lengths = patterns.groupBy(*match_keys).agg(
        collect_set(length("piece")).alias("lengths")
    )
    values = origins.select("origin", "origin.*").unpivot(
        "origin", list(FIRST_TOUCH_FIELDS), "match_field", "value"
    )
    substrings_sql = """
        CASE match_kind
            WHEN 'equals' THEN array(value)
            WHEN 'prefix' THEN transform(lengths, n -> left(value, n))
            WHEN 'contains' THEN flatten(transform(lengths, n ->
                transform(sequence(1, greatest(length(value) - n + 1, 1)), start -> substr(value, start, n))))
        END"""
    # Safe to broadcast: `lengths` has at most nine rows, one per field and kind.
    candidates = values.join(broadcast(lengths), "match_field").select(
        "origin",
        *match_keys,
        explode(array_distinct(expr(substrings_sql))).alias("piece"),
    )
    return (
        lookup_join(candidates, patterns, [*match_keys, "piece"])
        .groupBy("origin")
        .agg(F.min("rule").alias("winner"))
    )
