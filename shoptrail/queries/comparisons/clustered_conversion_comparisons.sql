SELECT
    comparison_name, count(*) AS users, absolute_conversion_difference, unpooled_standard_error,
    sqrt(
        users / nullif(users - 1, 0)
        * sum(((ya - conversion_rate_a * na) / sessions_a - (yb - conversion_rate_b * nb) / sessions_b) ** 2)
    ) AS clustered_standard_error,
    absolute_conversion_difference - 1.96 * clustered_standard_error AS lower_95,
    absolute_conversion_difference + 1.96 * clustered_standard_error AS upper_95
FROM $compared_users JOIN $conversion_estimates USING (comparison_name)
GROUP BY comparison_name, absolute_conversion_difference, unpooled_standard_error
