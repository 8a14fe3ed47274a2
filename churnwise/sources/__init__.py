"""Reading the warehouse tables with their declared schemas, and writing results."""
