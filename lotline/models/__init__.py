"""Model inputs, price regressors, tuning and scoring."""
