"""demandlake: an ERP sales-order demand report built on Apache Spark.

Raw ERP extracts (order headers, items, schedule lines, material master,
valuation, unit conversion and profit centres) are landed as text (bronze),
typed and joined (silver), and turned into a forecast-ready demand report in
base units with prices, organisation keys and stable keys (gold).  Warn-only
data-quality checks run at every layer and are logged.  The report is served
by count, page and by-key reads, and the master data can be pseudonymised
consistently and complemented with generated orders.

Every step is a lazy DataFrame function, so Spark's optimizer sees whole plans.
"""

__version__ = "0.1.0"
