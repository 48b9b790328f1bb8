-- One history row per channel. Repeated and late log rows do not change it.
--
-- The log is first reduced per channel and application, and per channel and campaign. Those keys spread a very
-- active channel over all tasks, and the two distinct counts become plain counts.
WITH reduced AS (
    SELECT
        channel_id,
        application_id,
        campaign_id,
        bool_or(is_accepted) AS is_accepted,
        max(offer_usd) AS offer_usd,
        max(status_at) AS status_at
    FROM (
        SELECT *, status RLIKE r'(?i)\A *accepted *\z' AS is_accepted
        FROM sponsorships
        WHERE channel_id IS NOT NULL
    )
    GROUP BY GROUPING SETS ((channel_id, application_id), (channel_id, campaign_id))
)
SELECT
    channel_id,
    count(application_id) AS n_applications,
    count_if(application_id IS NOT NULL AND is_accepted) AS n_accepted,
    count(campaign_id) AS n_campaigns,
    max(offer_usd) AS best_offer_usd,
    max(status_at) AS last_status_at
FROM reduced
GROUP BY channel_id;
