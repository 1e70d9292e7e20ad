-- The model frame, scored by the chosen ridge model.
WITH frame AS ({{model_frame}}) FROM ({{tuned_predictions}})
