"""Query plan patterns that handle data skew, where one group holds a large share of the rows."""
