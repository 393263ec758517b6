"""Statistical models built on the serving table."""
