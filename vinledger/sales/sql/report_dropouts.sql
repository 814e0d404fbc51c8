WITH sales AS (SELECT * FROM vehicles WHERE vin IS NOT NULL),
passing AS {{passing_sales}},
with_buyer AS (SELECT * FROM passing SEMI JOIN buyers USING (doc_number, doc_type)),
with_model AS (SELECT * FROM with_buyer SEMI JOIN {{survey_models}} USING (model_code)),
shown AS (
    SELECT vin FROM sales
    JOIN {{survey_models}} USING (model_code)
    JOIN buyers USING (doc_number, doc_type)
    JOIN {{placed_cities}} USING (city_code)
)
SELECT DISTINCT vin,
       CASE WHEN vin NOT IN (SELECT vin FROM sales) THEN 'unknown_vehicle'
            WHEN vin NOT IN (SELECT vin FROM sales WHERE sold_on IS NOT NULL) THEN 'not_sold'
            WHEN vin NOT IN (SELECT vin FROM passing) THEN 'blocked_code'
            WHEN vin NOT IN (SELECT vin FROM with_buyer) THEN 'no_buyer'
            WHEN vin NOT IN (SELECT vin FROM with_model) THEN 'no_model'
            WHEN vin IN (SELECT vin FROM excluded_vins) THEN 'excluded'
            WHEN vin NOT IN (SELECT vin FROM shown) THEN 'no_city'
            ELSE 'reported' END AS outcome
FROM feed_rows
WHERE vin IS NOT NULL
