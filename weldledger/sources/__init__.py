"""Reading and writing the register's inputs and outputs."""
