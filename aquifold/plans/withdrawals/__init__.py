"""Water withdrawals."""
