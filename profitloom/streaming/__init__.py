"""streaming of profitloom."""
