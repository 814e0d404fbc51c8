SELECT DISTINCT row_id, delivered_on,
       coalesce(strftime(delivered_on, '%d/%m/%Y 12:00:00'), f.last_update, '') AS last_update,
       coalesce(strftime(delivered_on, '%d/%m/%Y'), f.valid_from, '') AS valid_from,
       coalesce(strftime(delivered_on, '%d/%m/%Y'), f.delivery_date, '') AS delivery_date,
       coalesce(strftime(delivered_on, '%d/%m/%Y'), f.survey_date, '') AS survey_date,
       coalesce(strftime(delivered_on, '%d/%m/%Y') <> coalesce(f.delivery_date, ''), false)
           AS date_moved
FROM feed_rows f LEFT JOIN deliveries USING (vin)
