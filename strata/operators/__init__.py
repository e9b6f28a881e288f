"""DataFrame operators: STAGE, series, marts, quality, catalog, person rows, estimates and models."""
