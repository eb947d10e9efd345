"""End-to-end pipelines that span multiple tables: the warehouse load and the dashboard refresh."""
