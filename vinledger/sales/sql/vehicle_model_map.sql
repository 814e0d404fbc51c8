SELECT DISTINCT vin, model_code, survey_model
FROM vehicles JOIN {{survey_models}} USING (model_code)
WHERE vin IS NOT NULL
