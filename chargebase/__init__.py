"""chargebase: Spark jobs that turn landed electric-vehicle charging-site records into
clean station tables, connector tables, quality checks, reports and spatial answers."""

__version__ = "0.1.0"
