"""DataFrame -> DataFrame operators of the clickstream jobs."""
