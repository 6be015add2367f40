"""Review workload: intake, backlog, forecasts and staffing."""
