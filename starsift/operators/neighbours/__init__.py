"""Nearest-neighbour searches. Each returns ``(id, rank, neighbour, score)``, best first, with ties broken by id."""
