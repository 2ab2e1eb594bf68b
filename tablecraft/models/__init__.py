"""Model helpers on MLlib: evaluation aggregates, linear models, a data-parallel neural regressor."""
