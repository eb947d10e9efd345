"""I/O for CSV feeds, the delivery archive, stored tables and scratch storage."""
