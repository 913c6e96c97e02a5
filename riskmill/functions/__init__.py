"""Column expressions for text, monetary amounts, category codes and risk bands."""
