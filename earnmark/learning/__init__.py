"""Models fitted on the feeds: forecasting, name matching, regression, clustering and imputation."""
