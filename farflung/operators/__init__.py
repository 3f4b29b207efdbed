"""Generic DataFrame operators for feature engineering, K-means, scoring and outlier detection."""
