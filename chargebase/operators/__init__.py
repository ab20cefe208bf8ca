"""DataFrame -> DataFrame jobs: cleaning, enrichment, loading, connectors, reports, dashboards,
profiling, spatial queries and landing audits."""
