SELECT DISTINCT vin,
       CASE stage WHEN 'parked' THEN 'No' WHEN 'released' THEN 'Procesado'
                  WHEN 'resent' THEN 'Reenvio' ELSE 'Si' END AS status
FROM {{staged_feed}}
