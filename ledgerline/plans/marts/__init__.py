"""Food-delivery star schema: staging, dimensions, facts, reports and insights."""
