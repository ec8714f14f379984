"""Reports on trips, revenue, demand and the route network."""
