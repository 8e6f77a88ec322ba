"""Storage I/O for inputs, photo directories, databases and the warehouse."""
