WITH tested AS (
    SELECT
        session_key, rule_id, rule_priority, channel, match_kind, lower(match_text) AS needle,
        lower(CASE match_field
            WHEN 'source' THEN acquisition_source
            WHEN 'medium' THEN acquisition_medium
            WHEN 'campaign' THEN acquisition_campaign
        END) AS haystack
    FROM $session_first_touch
    JOIN channel_rules ON match_text IS NOT NULL
), winners AS (
    SELECT DISTINCT ON (session_key) session_key, rule_id, channel
    FROM tested
    WHERE CASE match_kind
        WHEN 'equals' THEN haystack = needle
        WHEN 'prefix' THEN starts_with(haystack, needle)
        WHEN 'contains' THEN contains(haystack, needle)
    END
    ORDER BY rule_priority, rule_id
)
SELECT session_key, rule_id, ifnull(channel, 'Other') AS channel
FROM $session_first_touch LEFT JOIN winners USING (session_key)
