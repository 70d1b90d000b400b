"""Feed usage analytics: user engagement, post performance and daily seasonality."""
