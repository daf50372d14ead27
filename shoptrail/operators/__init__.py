"""DataFrame -> DataFrame transforms, batch or streaming where noted."""
