"""Column expressions shared by every job: cell typing, keys, addresses, codes."""
