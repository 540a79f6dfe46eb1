"""Report plans: filter contexts, measures under them, report tables, dashboards and jobs."""
