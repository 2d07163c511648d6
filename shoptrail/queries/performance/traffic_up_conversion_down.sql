WITH weeks AS (FROM $kpis_by_grain WHERE grain = 'segment week')
SELECT
    this.week_start, acquisition_channel, device_category,
    this.sessions, prior.sessions AS previous_sessions,
    this.session_conversion_rate, prior.session_conversion_rate AS previous_conversion_rate
FROM weeks AS this JOIN weeks AS prior USING (acquisition_channel, device_category)
WHERE this.week_start = prior.week_start + 7
    AND this.sessions > prior.sessions
    AND this.purchase_sessions * prior.sessions < prior.purchase_sessions * this.sessions
