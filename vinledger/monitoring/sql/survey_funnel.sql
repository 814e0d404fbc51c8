WITH handed AS (
    SELECT vin, coalesce(dealer_code, '') AS dealer_code,
           strftime(make_timestamp(epoch_us(handed_over_at)), '%Y-%m') AS handover_month
    FROM vehicles LEFT JOIN showrooms USING (showroom_id)
    WHERE vin <> '' AND sold_on IS NOT NULL AND upper(rtrim(service, ' ')) = 'PAR'
      AND handover_month BETWEEN '2024-04' AND '2024-06'
    QUALIFY row_number() OVER (
        PARTITION BY vin ORDER BY handed_over_at DESC, showroom_id NULLS LAST) = 1
), outgoing AS {{next_feed}}, stages AS (
    SELECT dealer_code, handover_month,
           vin IN (SELECT vin FROM feed_rows) AS is_reported,
           vin IN (SELECT vin FROM {{feed_backup}}) AS is_readable,
           vin IN (SELECT vin FROM {{vin_status}} WHERE status <> 'No') AS has_status,
           vin IN (SELECT vin FROM outgoing) AS goes_out,
           vin IN (SELECT vin FROM outgoing WHERE survey_ok = 'Y') AS consents
    FROM handed
)
SELECT dealer_code, handover_month, count(*) AS handed_over,
       count(*) FILTER (is_reported) AS reported,
       count(*) FILTER (is_readable) AS readable,
       count(*) FILTER (is_readable AND has_status) AS cleared,
       count(*) FILTER (is_readable AND has_status AND goes_out) AS sent,
       count(*) FILTER (is_readable AND has_status AND consents) AS surveyed,
       surveyed / handed_over AS surveyed_share
FROM stages
GROUP BY dealer_code, handover_month
