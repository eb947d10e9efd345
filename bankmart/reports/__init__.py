"""Reports on the star schema.

Where possible, transactions are aggregated by dimension key before joining the dimension. Partial aggregation
reduces a hot account or customer key to one row per task before any shuffle, which avoids join skew.
"""
