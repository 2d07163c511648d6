-- The standard channel grouping, as patterns for the whole lower-cased source and medium.
SELECT *
FROM (VALUES
    (1, '\(direct\)', '.*', 'Direct'),
    (2, '.*', '\(none\)', 'Direct'),
    (3, '.*', '.*(email|e-mail|e_mail).*', 'Email'),
    (4, '.*', '.*(cpc|ppc|paidsearch|paid_search).*', 'Paid Search'),
    (5, '.*', 'organic', 'Organic Search'),
    (6, '.*', '.*(paid_social|paidsocial|social_paid).*', 'Paid Social'),
    (7, '.*', '.*(social|sm).*', 'Organic Social'),
    (8, '.*', '.*(display|cpm|banner).*', 'Display'),
    (9, '.*', 'referral', 'Referral'),
    (10, '.*', '.*affiliate.*', 'Affiliates'),
    (11, '.*', '.*', 'Other')
) AS patterns(precedence, source_pattern, medium_pattern, channel)
