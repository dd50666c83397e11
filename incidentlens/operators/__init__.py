"""Relational building blocks: yearly means, shares, top-k and calendar windows."""
