"""operators of profitloom."""
