"""Reports over the star schema: the dashboard, trends over time, and flows between zones."""
