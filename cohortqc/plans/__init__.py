"""Stage plans and whole runs built from the operators."""
