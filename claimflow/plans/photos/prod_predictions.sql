-- The predictions of the model in use.
SELECT "path", "label", score FROM top_predictions JOIN prod_version USING (model_version)
