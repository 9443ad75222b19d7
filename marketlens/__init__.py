"""Marketplace analytics on Spark.

Feature tables per order, seller, product, category and review, built as lazy
DataFrame jobs over the raw marketplace tables (orders, order lines, reviews,
payments, customers, sellers, products, category names and zip geolocation).
"""

__version__ = "0.1.0"
