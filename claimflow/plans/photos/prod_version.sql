-- The model version in use, or null.
SELECT max(model_version) AS model_version FROM damage_models WHERE list_contains(aliases, 'prod')
