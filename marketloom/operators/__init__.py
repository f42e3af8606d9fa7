"""DataFrame-to-DataFrame transformations.

A ``prices`` argument has the schema of the daily price table and one row per ticker and day. This makes
windows partitioned by ticker safe at any table size: each partition has at most one row per calendar
day. Groups that do grow with the data (a day, an industry, an ingested file, a company) are either
reduced with map-side partial aggregation or split, as in ``ranking`` and ``correlations``.

Most operators are lazy. Those documented as eager write to shared storage to freeze a sample, truncate
lineage or measure a size; the DataFrame they return reads from that location.
"""
