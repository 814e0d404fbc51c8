WITH cases AS (
    SELECT vin, showroom_id, make_timestamp(epoch_us(handed_over_at))::DATE AS handed_over_on,
           min(delivered_on) AS delivered_on
    FROM vehicles JOIN deliveries USING (vin)
    WHERE handed_over_at IS NOT NULL AND delivered_on IS NOT NULL
    GROUP BY 1, 2, 3
), sorted AS (
    SELECT showroom_id, list_sort(list((delivered_on - handed_over_on)::INT)) AS gaps
    FROM cases
    GROUP BY showroom_id
)
SELECT showroom_id, dealer_code, len(gaps) AS cases,
       len(list_filter(gaps, lambda gap: gap = 0)) AS same_day_cases, list_avg(gaps) AS mean_gap,
       gaps[(len(gaps) + 1) // 2] AS median_gap, gaps[(95 * len(gaps) + 99) // 100] AS p95_gap
FROM sorted JOIN showrooms USING (showroom_id)
