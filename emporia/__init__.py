"""Commerce analytics on Spark.

Analyses of a marketplace's orders, customers, items, products, payments and
reviews, each written as a Spark job over the seven raw tables: data-quality
checks, money and category cleaning, sales trends, customer segmentation,
product concentration, delivery performance, outlier audits, cohort retention
and the star-schema tables a dashboard reads.
"""

from emporia.sources.tables import Tables, load_tables, tables_from

__all__ = ["Tables", "load_tables", "tables_from"]
