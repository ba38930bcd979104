"""Model training, validation, tuning and ensembling on `features` and `label` columns."""
