"""Model training and evaluation: Lasso by (communication-avoiding) stochastic
FISTA, logistic regression, scoring and ROC area."""
