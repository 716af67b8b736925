"""DataFrame operators that Spark lacks: spatial joins, dissolves, graphs and estimators."""
