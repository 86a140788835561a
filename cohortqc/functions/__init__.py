"""Column expressions: text handling, gVCF parsing and the call filters."""
