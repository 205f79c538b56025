"""Query plans: the craftsman mart, analytic reports, loading pipelines and models."""
