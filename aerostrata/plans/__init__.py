"""Silver and gold table definitions and the warehouse logic that refreshes them."""
