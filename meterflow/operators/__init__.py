"""DataFrame -> DataFrame building blocks keyed by series: resampling, features, splits, profiles."""
