"""Support-chat and order-lifecycle analytics for a food-delivery service, on PySpark."""
