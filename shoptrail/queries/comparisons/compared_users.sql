-- Per comparison and user: sessions (n) and purchase sessions (y) in populations a and b.
SELECT
    comparison_name, population_a, population_b, user_pseudo_id,
    count(*) FILTER (population = population_a) AS na,
    count(*) FILTER (population = population_a AND has_purchase = 1) AS ya,
    count(*) FILTER (population = population_b) AS nb,
    count(*) FILTER (population = population_b AND has_purchase = 1) AS yb
FROM (UNPIVOT $fct_sessions ON user_type, acquisition_channel INTO NAME dimension VALUE population)
JOIN (VALUES
    ('Returning vs New Sessions', 'user_type', 'Returning Session', 'New Session'),
    ('Referral vs Paid Search', 'acquisition_channel', 'Referral', 'Paid Search')
) AS pairs(comparison_name, dimension, population_a, population_b) USING (dimension)
WHERE population IN (population_a, population_b)
GROUP BY ALL
