"""Statistical models fitted to the collision records."""
