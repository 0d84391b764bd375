"""Column expressions shared by the operators. All of them use only built-in Spark functions."""
