"""sources of profitloom."""
