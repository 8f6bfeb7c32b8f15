"""Reports, dashboard queries, findings and batch jobs."""
