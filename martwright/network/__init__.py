"""The staffing network: a bipartite graph of consultants and projects, linked by booked hours."""
