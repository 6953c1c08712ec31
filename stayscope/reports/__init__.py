"""Market reports on prices, occupancy, hosts and demand."""
