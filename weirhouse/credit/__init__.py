"""Credit products, applications and leads."""
