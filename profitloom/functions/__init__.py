"""functions of profitloom."""
