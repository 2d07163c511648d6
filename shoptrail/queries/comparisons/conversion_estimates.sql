-- The comparisons mart without its two columns of free wording.
SELECT
    comparison_name, population_a, population_b,
    sum(na)::BIGINT AS sessions_a, sum(ya)::BIGINT AS purchase_sessions_a,
    sum(nb)::BIGINT AS sessions_b, sum(yb)::BIGINT AS purchase_sessions_b,
    'Session' AS unit_of_analysis,
    sum(ya) / sum(na) AS conversion_rate_a,
    sum(yb) / sum(nb) AS conversion_rate_b,
    sum(ya) / sum(na) - sum(yb) / sum(nb) AS absolute_conversion_difference,
    sum(ya) * sum(nb) / nullif(sum(yb) * sum(na), 0) AS relative_conversion_ratio,
    sqrt(sum(ya) * sum(na - ya) / sum(na) ** 3 + sum(yb) * sum(nb - yb) / sum(nb) ** 3) AS unpooled_standard_error,
    absolute_conversion_difference - 1.96 * unpooled_standard_error AS lower_95_ci_absolute_difference,
    absolute_conversion_difference + 1.96 * unpooled_standard_error AS upper_95_ci_absolute_difference
FROM $compared_users
GROUP BY comparison_name, population_a, population_b
HAVING sum(na) > 0 AND sum(nb) > 0
