"""Reports for the support and operations teams, on agents, queues, customers and orders."""
