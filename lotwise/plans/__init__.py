"""End-to-end plans: the warehouse tables, the market views and the reports."""
