"""Analytics built on the models: sales, customers, marketing, attribution and approximate aggregations."""
