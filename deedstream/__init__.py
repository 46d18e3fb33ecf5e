"""deedstream: property-sales analytics on Spark.

Ingests raw sale records (paged JSON API responses or landed batches), cleans
them, merges them into a deduplicated month-partitioned sales table and
computes monthly counts, exact medians and rolling medians of price and price
per square foot, overall and per group (ZIP, borough, neighborhood, ...).
Everything is expressed as Spark DataFrame plans so that it scales out.
"""

__version__ = "0.1.0"
