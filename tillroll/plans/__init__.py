"""Reports and jobs over the warehouse tables."""
