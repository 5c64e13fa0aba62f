"""starmart: a retail star-schema warehouse built as Spark DataFrame jobs.

Raw order, customer and catalogue feeds are staged, cleaned into a star schema
(``fact_orders``, ``dim_customers``, ``dim_products``), rolled up into reporting
marts and gated by data-quality checks. Every step is a function from
DataFrames to DataFrames, so Catalyst plans each job end to end; I/O happens
at the edges (``starmart.sources``).
"""

__version__ = "0.1.0"
