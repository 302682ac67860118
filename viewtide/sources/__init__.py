"""Input readers and the warehouse tables maintained by the jobs."""
