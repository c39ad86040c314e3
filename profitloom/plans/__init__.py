"""plans of profitloom."""
